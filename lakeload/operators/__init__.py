"""DataFrame-to-DataFrame building blocks of the lake jobs."""
