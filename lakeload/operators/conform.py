"""Binding a batch to its target table: by position, with explicit casts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.sources.catalog import TableSchema


def conform(df: DataFrame, schema: TableSchema, columns: list[str] | None = None,
            safe: bool = False) -> DataFrame:
    """Rename and cast ``df``'s columns, by position, to ``columns`` of ``schema``.

    ``columns`` defaults to all of the table's columns in table order. The
    i-th input column feeds the i-th target column whatever its name. A
    value that does not convert fails the job, unless ``safe`` turns it into
    NULL.
    """
    names = columns or schema.names
    if len(df.columns) != len(names):
        raise ValueError(
            f"{len(df.columns)} columns cannot bind to {len(names)} columns of {schema.name}: {names}"
        )
    places = [f"_{i}" for i in range(len(names))]  # input names may repeat
    out = []
    for src, dst in zip(places, names):
        t = schema.type_of(dst)
        c = F.col(src)
        out.append((c.try_cast(t) if safe else c.cast(t)).alias(dst))
    return df.toDF(*places).select(*out)


def stamp(df: DataFrame, column: str, date: str) -> DataFrame:
    """Give every row its batch's process date, whatever the data says."""
    return df.withColumn(column, F.lit(date))
