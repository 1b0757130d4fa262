"""Catalog tables and their schemas.

The loaders never create a target: they read its schema from the catalog.
Schemas travel as a small DataFrame ``(table_name, ordinal, column_name,
data_type, is_partition)`` so that one job can handle several targets; build
it from the live catalog with ``catalog_columns`` or pass a stored copy.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_partition", T.BooleanType()),
])


@dataclass(frozen=True)
class TableSchema:
    """Ordered columns of one table, partition columns last."""

    name: str
    columns: tuple[tuple[str, str], ...]  # (name, Spark SQL type) in table order
    partitions: tuple[str, ...]

    @property
    def data_columns(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.partitions]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All partitions of a catalog table, with partition values typed as declared."""
    return spark.table(name)


def table_schema(spark: SparkSession, name: str) -> TableSchema:
    """Schema of a catalog table, from the catalog itself."""
    cols = spark.catalog.listColumns(name)
    fields = {f.name: f.dataType.simpleString() for f in spark.table(name).schema.fields}
    ordered = [c.name for c in cols if not c.isPartition] + [c.name for c in cols if c.isPartition]
    return TableSchema(
        name=name,
        columns=tuple((c, fields[c]) for c in ordered),
        partitions=tuple(c.name for c in cols if c.isPartition),
    )


def catalog_columns(spark: SparkSession, names: dict[str, str] | list[str]) -> DataFrame:
    """Schemas of catalog tables as a ``(table_name, ordinal, ...)`` DataFrame.

    ``names`` maps the logical name to report to the catalog name (or lists
    catalog names to report as they are).
    """
    mapping = dict(names) if isinstance(names, dict) else {n: n for n in names}
    rows = []
    for logical, physical in mapping.items():
        s = table_schema(spark, physical)
        for i, (c, t) in enumerate(s.columns, start=1):
            rows.append((logical, i, c, t, c in s.partitions))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def schema_from_columns(columns: DataFrame, table: str) -> TableSchema:
    """Schema of ``table`` from a catalog-columns DataFrame (a few rows)."""
    rows = (
        columns.filter(F.col("table_name") == table)
        .select("ordinal", "column_name", "data_type", "is_partition")
        .collect()
    )
    if not rows:
        raise ValueError(f"table {table} is not in the catalog")
    rows = sorted({(r.ordinal, r.column_name, r.data_type, r.is_partition) for r in rows})
    return TableSchema(
        name=table,
        columns=tuple((r[1], r[2]) for r in rows),
        partitions=tuple(r[1] for r in rows if r[3]),
    )


def data_columns(spark: SparkSession, table: str) -> list[str]:
    """A table's columns without its partition columns, in table order."""
    return table_schema(spark, table).data_columns


def data_column_counts(columns: DataFrame) -> DataFrame:
    """``(table_name, n_data_columns)`` from a catalog-columns DataFrame."""
    return (
        columns.filter(~F.col("is_partition"))
        .groupBy("table_name")
        .agg(F.count_distinct("column_name").alias("n_data_columns"))
    )


def header_names(columns: DataFrame) -> DataFrame:
    """``(table_name, names)``: upper-cased data columns in catalog order."""
    return (
        columns.filter(~F.col("is_partition"))
        .dropDuplicates(["table_name", "column_name"])
        .groupBy("table_name")
        .agg(F.sort_array(F.collect_list(F.struct("ordinal", F.upper("column_name").alias("n")))).alias("s"))
        .select("table_name", F.transform("s", lambda x: x.getField("n")).alias("names"))
    )
