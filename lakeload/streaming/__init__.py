"""Continuous loading of deliveries as they land (Structured Streaming)."""
