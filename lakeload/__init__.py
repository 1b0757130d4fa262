"""Load, repair and query a date-partitioned data lake with Spark.

The package turns the routine work of a landing zone into distributed
DataFrame jobs:

* ``sources``    read landed files, the landing-zone tables and catalog tables;
* ``functions``  column expressions shared by every job (decoding, field
  splitting, id and date parsing, text normalisation);
* ``operators``  DataFrame-to-DataFrame building blocks: charset detection,
  the reading rule, delivery validation, incremental (delta) filters,
  header repair and the sinks;
* ``plans``      whole jobs built from those operators: full and incremental
  file and query loads, header repair, ad hoc queries and the lake reports;
* ``streaming``  the same loads run continuously as files land.

Every function takes the caller's ``SparkSession`` and paths as arguments.
"""

__version__ = "0.1.0"
