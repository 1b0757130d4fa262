"""Reports on the raw zone's person and address tables.

Raw tables keep every value as delivered text. These reports read them as
they are and measure what the lake holds: counts per partition, missing
values, copies, ids spelled several ways, identity numbers shared by several
persons, and how each person's record evolved.

A person is identified by the number its ``id_persona`` stands for
(``functions.id_number``); rows without one take no part unless a report
says otherwise. A *version* of a person is ``(nombre, dni, fecha_nac)`` as
stored, compared exactly with NULL equal to NULL.

Every report is built from aggregations that Spark combines map-side, so a
hot key (a placeholder identity number, a NULL id) costs one partial row
per task; windows only run over per-person series already reduced to one
row per date.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.numbers import dni_number, id_number

VERSION = ("nombre", "dni", "fecha_nac")
DATE = "fecha_proceso"


def _same(cols: tuple[str, ...], left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def with_id_number(df: DataFrame, name: str = "idn") -> DataFrame:
    return df.withColumn(name, id_number("id_persona"))


def numbered(df: DataFrame) -> DataFrame:
    """Rows that have an id number, with it in ``idn``."""
    return with_id_number(df).filter(F.col("idn").isNotNull())


def data_columns_of(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != DATE]


def partition_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULL ids and distinct id texts per table and partition."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.groupBy(DATE).agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("id_persona").isNull()).alias("n_null_ids"),
                F.count_distinct("id_persona").alias("n_distinct_ids"),
            ).select(F.lit(name).alias("table_name"), DATE, "n_rows", "n_null_ids", "n_distinct_ids")
        )
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_ids(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct id texts per table and partition (HyperLogLog++)."""
    parts = [
        df.groupBy(DATE)
        .agg(F.approx_count_distinct("id_persona", rsd).cast("double").alias("est_ids"))
        .select(F.lit(name).alias("table_name"), DATE, "est_ids")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _ws_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs, the text ``null`` and blanks per table, data column and partition."""
    parts = []
    for name, df in tables.items():
        cols = data_columns_of(df)
        long = df.unpivot([DATE], cols, "column_name", "value")
        parts.append(
            long.groupBy("column_name", DATE).agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("value").isNull()).alias("n_null"),
                F.count_if(F.lower(_ws_trim(F.col("value"))) == "null").alias("n_null_text"),
                F.count_if(F.col("value").isNotNull() & F.col("value").rlike(r"^\s*\z")).alias("n_blank"),
            ).select(F.lit(name).alias("table_name"), "column_name", DATE,
                     "n_rows", "n_null", "n_null_text", "n_blank")
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equals NULL), with their size."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies")).filter("n_copies >= 2")


def dni_conflicts(personas: DataFrame) -> DataFrame:
    """Identity numbers recorded for two or more person ids."""
    pairs = (
        personas.select(id_number("id_persona").alias("idn"), dni_number("dni").alias("dni"))
        .filter(F.col("idn").isNotNull() & F.col("dni").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("dni")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("idn")).alias("ids"))
        .filter("n_ids >= 2")
    )


def padded_id_variants(tables: list[DataFrame]) -> DataFrame:
    """Id numbers stored under two or more distinct texts across tables."""
    ids = reduce(DataFrame.unionByName, [t.select("id_persona") for t in tables])
    spell = (
        ids.filter(F.col("id_persona").isNotNull())
        .distinct()
        .select(id_number("id_persona").alias("id_number"), "id_persona")
        .filter(F.col("id_number").isNotNull())
    )
    return (
        spell.groupBy("id_number")
        .agg(F.count(F.lit(1)).alias("n_spellings"), F.array_sort(F.collect_list("id_persona")).alias("spellings"))
        .filter("n_spellings >= 2")
    )


def latest_records(df: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Per id number, the row with the greatest ``(fecha_proceso, *order)``.

    Struct comparison puts NULL lowest and compares text by code point.
    """
    best = numbered(df).groupBy("idn").agg(F.max(F.struct(DATE, *order)).alias("r"))
    return best.select(F.col("idn").alias("id_persona"), *[F.col(f"r.{c}").alias(c) for c in order],
                       F.col(f"r.{DATE}").alias(DATE))


def latest_person_record(personas: DataFrame) -> DataFrame:
    """Current view of each person: the most recent stored record."""
    return latest_records(personas, VERSION).select("id_persona", *VERSION, DATE)


def person_value_spans(personas: DataFrame) -> DataFrame:
    """Each version of each person with its first and last date and date count."""
    return (
        numbered(personas)
        .groupBy("idn", *VERSION)
        .agg(F.min(DATE).alias("first_seen"), F.max(DATE).alias("last_seen"),
             F.count_distinct(DATE).alias("n_dates"))
        .select(F.col("idn").alias("id_persona"), *VERSION, "first_seen", "last_seen", "n_dates")
    )


def reverted_changes(personas: DataFrame) -> DataFrame:
    """Dates on which a person's single version returned to an earlier one.

    Only dates on which the person has exactly one distinct version count.
    """
    versions = numbered(personas).select("idn", DATE, *VERSION).distinct()
    single = (
        versions.groupBy("idn", DATE)
        .agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*VERSION)).alias("v"))
        .filter("n = 1")
        .select("idn", DATE, *[F.col(f"v.{c}").alias(c) for c in VERSION])
    )
    # Per person one row per date: the window never holds more rows than dates.
    w = Window.partitionBy("idn").orderBy(DATE)
    seq = single.select("idn", DATE, *VERSION, *[F.lag(c).over(w).alias(f"prev_{c}") for c in VERSION],
                        F.lag(DATE).over(w).alias("prev_date"))
    changed = seq.filter(F.col("prev_date").isNotNull() & ~reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in VERSION]))
    firsts = single.groupBy("idn", *VERSION).agg(F.min(DATE).alias("first_date"))
    c, f = changed.alias("c"), firsts.alias("f")
    joined = c.join(f, (F.col("c.idn") == F.col("f.idn")) & _same(VERSION, "c", "f"))
    return joined.filter(F.col("f.first_date") < F.col(f"c.{DATE}")).select(
        F.col("c.idn").alias("id_persona"), F.col(f"c.{DATE}").alias("revert_date"))


def partition_diff(personas: DataFrame, old: str, new: str) -> DataFrame:
    """Persons added, removed or changed between two partitions."""
    v = numbered(personas).filter(F.col(DATE).isin(old, new)).select("idn", DATE, *VERSION).distinct()
    o = v.filter(F.col(DATE) == old).drop(DATE).alias("o")
    n = v.filter(F.col(DATE) == new).drop(DATE).alias("n")
    matched = o.join(n, (F.col("o.idn") == F.col("n.idn")) & _same(VERSION, "o", "n"), "full_outer")
    per_id = matched.groupBy(F.coalesce("o.idn", "n.idn").alias("idn")).agg(
        F.count_if(F.col("n.idn").isNull()).alias("only_old"),
        F.count_if(F.col("o.idn").isNull()).alias("only_new"),
        F.count_if(F.col("o.idn").isNotNull() & F.col("n.idn").isNotNull()).alias("both"),
    )
    ids_old = o.select(F.col("idn").alias("i")).distinct().withColumn("in_old", F.lit(True))
    ids_new = n.select(F.col("idn").alias("i")).distinct().withColumn("in_new", F.lit(True))
    p = per_id.join(ids_old, per_id.idn == ids_old.i, "left").drop("i").join(
        ids_new, per_id.idn == ids_new.i, "left").drop("i")
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when((F.col("only_old") > 0) | (F.col("only_new") > 0), F.lit("changed"))
    )
    return p.select(F.col("idn").alias("id_persona"), change.alias("change")).filter(F.col("change").isNotNull())


def running_distinct_ids(personas: DataFrame) -> DataFrame:
    """New persons per partition and the running total of persons."""
    firsts = numbered(personas).groupBy("idn").agg(F.min(DATE).alias(DATE))
    new = firsts.groupBy(DATE).agg(F.count(F.lit(1)).alias("new_ids"))
    dates = personas.select(DATE).distinct()
    per_date = dates.join(new, DATE, "left").select(DATE, F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"))
    # One row per partition date: a global window over a handful of rows.
    w = Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    return per_date.select(DATE, "new_ids", F.sum("new_ids").over(w).cast("bigint").alias("cumulative_ids"))


def ids_by_table_presence(personas: DataFrame, domicilios: DataFrame) -> DataFrame:
    """Persons in both raw tables, only in personas, only in domicilios."""
    p = numbered(personas).select("idn").distinct().withColumn("p", F.lit(True))
    d = numbered(domicilios).select("idn").distinct().withColumn("d", F.lit(True))
    both = p.join(d, "idn", "full_outer").agg(
        F.count_if(F.col("p").isNotNull() & F.col("d").isNotNull()).alias("both"),
        F.count_if(F.col("d").isNull()).alias("personas_only"),
        F.count_if(F.col("p").isNull()).alias("domicilios_only"),
    )
    return both.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("category"), F.col(k).cast("bigint").alias("n_ids"))
        for k in ("both", "personas_only", "domicilios_only")
    ])).alias("r")).select("r.category", "r.n_ids")


def approx_frequent_values(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of its non-NULL rows.

    Counts are exact: a grouped count is combined map-side, so even a value
    holding a third of the rows costs one partial count per task.
    """
    vals = df.filter(F.col(column).isNotNull())
    total = vals.count()
    counts = vals.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= F.lit(min_share * total)).select(
        column, F.col("n").cast("double").alias("est_rows"))


# Reference SQL (DuckDB dialect) stating what the reports above return, over
# the raw tables registered as views under their own names.
ID_NUMBER_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,18}}') "
                 "THEN CAST(trim({c}) AS BIGINT) END")
DNI_NUMBER_SQL = ("CASE WHEN regexp_full_match(replace(trim({c}), '.', ''), '[0-9]{{7,8}}') "
                  "AND NOT regexp_full_match(replace(trim({c}), '.', ''), '0+') "
                  "THEN CAST(replace(trim({c}), '.', '') AS BIGINT) END")

PARTITION_ROW_COUNTS_SQL = """
SELECT 'raw_personas' AS table_name, fecha_proceso, count(*) AS n_rows,
       count(*) FILTER (WHERE id_persona IS NULL) AS n_null_ids, count(DISTINCT id_persona) AS n_distinct_ids
FROM raw_personas GROUP BY fecha_proceso
UNION ALL
SELECT 'raw_domicilios', fecha_proceso, count(*), count(*) FILTER (WHERE id_persona IS NULL),
       count(DISTINCT id_persona)
FROM raw_domicilios GROUP BY fecha_proceso
"""

_NULL_PROFILE_COLUMNS = {
    "raw_personas": ("id_persona", "nombre", "dni", "fecha_nac"),
    "raw_domicilios": ("id_persona", "calle", "numero", "localidad", "cod_postal"),
}
NULL_PROFILE_SQL = "WITH long AS (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, fecha_proceso, {c} AS value FROM {t}"
    for t, cols in _NULL_PROFILE_COLUMNS.items() for c in cols
) + """)
SELECT table_name, column_name, fecha_proceso, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) = 'null') AS n_null_text,
       count(*) FILTER (WHERE value IS NOT NULL AND regexp_full_match(value, '\\s*')) AS n_blank
FROM long GROUP BY ALL
"""

DUPLICATE_ROWS_SQL = """
SELECT id_persona, nombre, dni, fecha_nac, fecha_proceso, count(*) AS n_copies
FROM raw_personas GROUP BY ALL HAVING count(*) >= 2
"""

DNI_CONFLICTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT {ID_NUMBER_SQL.format(c='id_persona')} AS idn, {DNI_NUMBER_SQL.format(c='dni')} AS dni
  FROM raw_personas
)
SELECT dni, count(*) AS n_ids, list_sort(list(idn)) AS ids
FROM p WHERE idn IS NOT NULL AND dni IS NOT NULL GROUP BY dni HAVING count(*) >= 2
"""

PADDED_ID_VARIANTS_SQL = f"""
WITH s AS (
  SELECT DISTINCT id_persona FROM (SELECT id_persona FROM raw_personas UNION ALL SELECT id_persona FROM raw_domicilios)
  WHERE id_persona IS NOT NULL
), n AS (SELECT {ID_NUMBER_SQL.format(c='id_persona')} AS id_number, id_persona FROM s)
SELECT id_number, count(*) AS n_spellings, list_sort(list(id_persona)) AS spellings
FROM n WHERE id_number IS NOT NULL GROUP BY id_number HAVING count(*) >= 2
"""

LATEST_PERSON_RECORD_SQL = f"""
WITH n AS (SELECT {ID_NUMBER_SQL.format(c='id_persona')} AS idn, * FROM raw_personas),
r AS (
  SELECT *, row_number() OVER (PARTITION BY idn ORDER BY fecha_proceso DESC, nombre DESC NULLS LAST,
                               dni DESC NULLS LAST, fecha_nac DESC NULLS LAST) AS rn
  FROM n WHERE idn IS NOT NULL
)
SELECT idn AS id_persona, nombre, dni, fecha_nac, fecha_proceso FROM r WHERE rn = 1
"""

PERSON_VALUE_SPANS_SQL = f"""
WITH n AS (SELECT {ID_NUMBER_SQL.format(c='id_persona')} AS idn, * FROM raw_personas)
SELECT idn AS id_persona, nombre, dni, fecha_nac, min(fecha_proceso) AS first_seen,
       max(fecha_proceso) AS last_seen, count(DISTINCT fecha_proceso) AS n_dates
FROM n WHERE idn IS NOT NULL GROUP BY idn, nombre, dni, fecha_nac
"""

REVERTED_CHANGES_SQL = f"""
WITH n AS (SELECT DISTINCT {ID_NUMBER_SQL.format(c='id_persona')} AS idn, fecha_proceso, nombre, dni, fecha_nac
           FROM raw_personas),
one AS (
  SELECT idn, fecha_proceso, any_value(nombre) AS nombre, any_value(dni) AS dni, any_value(fecha_nac) AS fecha_nac
  FROM n WHERE idn IS NOT NULL GROUP BY idn, fecha_proceso HAVING count(*) = 1
),
seq AS (
  SELECT *, lag(nombre) OVER w AS pn, lag(dni) OVER w AS pd, lag(fecha_nac) OVER w AS pf,
         lag(fecha_proceso) OVER w AS prev_date
  FROM one WINDOW w AS (PARTITION BY idn ORDER BY fecha_proceso)
)
SELECT s.idn AS id_persona, s.fecha_proceso AS revert_date FROM seq s
WHERE s.prev_date IS NOT NULL
  AND NOT (s.nombre IS NOT DISTINCT FROM s.pn AND s.dni IS NOT DISTINCT FROM s.pd AND s.fecha_nac IS NOT DISTINCT FROM s.pf)
  AND EXISTS (SELECT 1 FROM one o WHERE o.idn = s.idn AND o.fecha_proceso < s.fecha_proceso
              AND o.nombre IS NOT DISTINCT FROM s.nombre AND o.dni IS NOT DISTINCT FROM s.dni
              AND o.fecha_nac IS NOT DISTINCT FROM s.fecha_nac)
"""

PARTITION_DIFF_SQL = f"""
WITH n AS (SELECT DISTINCT {ID_NUMBER_SQL.format(c='id_persona')} AS idn, fecha_proceso, nombre, dni, fecha_nac
           FROM raw_personas WHERE fecha_proceso IN ('20240109', '20240110')),
o AS (SELECT * FROM n WHERE fecha_proceso = '20240109' AND idn IS NOT NULL),
w AS (SELECT * FROM n WHERE fecha_proceso = '20240110' AND idn IS NOT NULL),
ids AS (SELECT idn FROM o UNION SELECT idn FROM w)
SELECT idn AS id_persona,
  CASE WHEN idn NOT IN (SELECT idn FROM o) THEN 'added'
       WHEN idn NOT IN (SELECT idn FROM w) THEN 'removed' ELSE 'changed' END AS change
FROM ids i
WHERE idn NOT IN (SELECT idn FROM o) OR idn NOT IN (SELECT idn FROM w)
   OR EXISTS (SELECT 1 FROM o WHERE o.idn = i.idn AND NOT EXISTS (SELECT 1 FROM w WHERE w.idn = o.idn
              AND w.nombre IS NOT DISTINCT FROM o.nombre AND w.dni IS NOT DISTINCT FROM o.dni
              AND w.fecha_nac IS NOT DISTINCT FROM o.fecha_nac))
   OR EXISTS (SELECT 1 FROM w WHERE w.idn = i.idn AND NOT EXISTS (SELECT 1 FROM o WHERE o.idn = w.idn
              AND w.nombre IS NOT DISTINCT FROM o.nombre AND w.dni IS NOT DISTINCT FROM o.dni
              AND w.fecha_nac IS NOT DISTINCT FROM o.fecha_nac))
"""

RUNNING_DISTINCT_IDS_SQL = f"""
WITH f AS (SELECT {ID_NUMBER_SQL.format(c='id_persona')} AS idn, min(fecha_proceso) AS d FROM raw_personas GROUP BY 1),
dates AS (SELECT DISTINCT fecha_proceso FROM raw_personas)
SELECT fecha_proceso,
       (SELECT count(*) FROM f WHERE idn IS NOT NULL AND d = fecha_proceso) AS new_ids,
       (SELECT count(*) FROM f WHERE idn IS NOT NULL AND d <= fecha_proceso) AS cumulative_ids
FROM dates
"""

IDS_BY_TABLE_PRESENCE_SQL = f"""
WITH p AS (SELECT DISTINCT {ID_NUMBER_SQL.format(c='id_persona')} AS idn FROM raw_personas),
d AS (SELECT DISTINCT {ID_NUMBER_SQL.format(c='id_persona')} AS idn FROM raw_domicilios)
SELECT 'both' AS category, count(*) AS n_ids FROM p WHERE idn IN (SELECT idn FROM d)
UNION ALL SELECT 'personas_only', count(*) FROM p WHERE idn IS NOT NULL AND idn NOT IN (SELECT idn FROM d WHERE idn IS NOT NULL)
UNION ALL SELECT 'domicilios_only', count(*) FROM d WHERE idn IS NOT NULL AND idn NOT IN (SELECT idn FROM p WHERE idn IS NOT NULL)
"""

APPROX_FREQUENT_DNI_SQL = """
SELECT dni, CAST(count(*) AS DOUBLE) AS est_rows FROM raw_personas WHERE dni IS NOT NULL GROUP BY dni
HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_personas WHERE dni IS NOT NULL)
"""
