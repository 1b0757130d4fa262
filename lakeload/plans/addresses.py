"""Reports joining persons with their addresses (``raw_domicilios``).

Addresses carry the person id and a process date. Persons and addresses are
matched on the id *number*, so padded and unpadded spellings meet.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.numbers import id_number
from lakeload.functions.text import squeeze_or_null, town_key
from lakeload.plans.persons import DATE, latest_person_record, latest_records, numbered

ADDRESS = ("calle", "numero", "localidad", "cod_postal")


def latest_address(domicilios: DataFrame) -> DataFrame:
    """Per id number, the address row of the greatest date (ties: greatest values)."""
    return latest_records(domicilios, ADDRESS)


def persons_with_address(personas: DataFrame, domicilios: DataFrame) -> DataFrame:
    """Each person's current record with their current address, if any."""
    p = latest_person_record(personas).select("id_persona", "nombre")
    a = latest_address(domicilios).select("id_persona", *ADDRESS)
    return p.join(a, "id_persona", "left").select("id_persona", "nombre", *ADDRESS)


def address_asof_person(personas: DataFrame, domicilios: DataFrame) -> DataFrame:
    """For every person row, the address valid on its process date (as-of join).

    Addresses are first reduced to one row per (id, date). The distinct
    (id, date) keys of the person rows are merged with them into one series
    per id, ordered by date with addresses first on equal dates; the last
    address seen so far is the one valid at each person key. The series holds
    at most one row per date and side, so no window grows with the data. The
    result joins back to every person row, repeats included.
    """
    addr = numbered(domicilios).groupBy("idn", DATE).agg(F.max(F.struct(*ADDRESS)).alias("a"))
    persons = numbered(personas)
    keys = persons.select("idn", DATE).distinct()
    series = addr.select("idn", DATE, F.lit(0).alias("side"), F.struct(
        F.col(DATE).alias("address_date"), F.col("a.calle").alias("calle"),
        F.col("a.localidad").alias("localidad")).alias("addr")).unionByName(
        keys.select("idn", DATE, F.lit(1).alias("side"), F.lit(None).cast(
            "struct<address_date:string,calle:string,localidad:string>").alias("addr")))
    w = Window.partitionBy("idn").orderBy(DATE, "side").rowsBetween(Window.unboundedPreceding, 0)
    asof = series.select("idn", DATE, "side", F.last("addr", ignorenulls=True).over(w).alias("addr")).filter("side = 1")
    out = persons.join(asof.drop("side"), ["idn", DATE], "left")
    return out.select(
        F.col("idn").alias("id_persona"), DATE, "nombre",
        F.col("addr.calle").alias("calle"), F.col("addr.localidad").alias("localidad"),
        F.col("addr.address_date").alias("address_date"),
    )


def orphan_addresses(personas: DataFrame, domicilios: DataFrame) -> DataFrame:
    """Address rows whose id number is unknown in ``raw_personas`` (or missing)."""
    known = numbered(personas).select("idn").distinct()
    d = domicilios.withColumn("idn", id_number("id_persona"))
    return d.join(known, "idn", "left_anti").select(*domicilios.columns)


def town_rollup(domicilios: DataFrame) -> DataFrame:
    """Rows and persons per town and month, per town, and in total."""
    d = domicilios.select(
        town_key("localidad").alias("town"), F.substring(DATE, 1, 6).alias("month"),
        id_number("id_persona").alias("idn"),
    )
    r = d.rollup("town", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("idn").alias("n_ids"),
        (F.grouping("town") + F.grouping("month")).cast("int").alias("level"),
    )
    return r.select("level", "town", "month", "n_rows", "n_ids")


def top_towns(domicilios: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` towns with most distinct persons; ties by town name."""
    d = domicilios.select(town_key("localidad").alias("town"), id_number("id_persona").alias("idn")).filter(
        F.col("town").isNotNull() & F.col("idn").isNotNull())
    counts = d.distinct().groupBy("town").agg(F.count(F.lit(1)).alias("n_ids"))
    top = counts.orderBy(F.desc("n_ids"), F.asc("town")).limit(n)
    # Ranking only the n rows left after the top-k.
    w = Window.orderBy(F.desc("n_ids"), F.asc("town"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "town", "n_ids")


def _address_key():
    return F.struct(*[F.lower(squeeze_or_null(c)).alias(c) for c in ("calle", "numero", "localidad")])


def address_moves(domicilios: DataFrame) -> DataFrame:
    """Persons whose set of addresses differs from their previous date's set."""
    d = numbered(domicilios).select("idn", DATE, _address_key().alias("addr")).distinct()
    sets = d.groupBy("idn", DATE).agg(F.to_json(F.array_sort(F.collect_list("addr"))).alias("s"))
    # One row per person and date: the window holds at most one row per date.
    w = Window.partitionBy("idn").orderBy(DATE)
    seq = sets.select("idn", DATE, "s", F.lag("s").over(w).alias("prev_s"), F.lag(DATE).over(w).alias("previous_date"))
    return seq.filter(F.col("previous_date").isNotNull() & (F.col("s") != F.col("prev_s"))).select(
        F.col("idn").alias("id_persona"), DATE, "previous_date")


# Reference SQL (DuckDB dialect) stating what the reports above return.
_IDN = ("CASE WHEN regexp_full_match(trim(id_persona), '[0-9]{1,18}') "
        "THEN CAST(trim(id_persona) AS BIGINT) END")
_TOWN = "lower(nullif(regexp_replace(trim(localidad), ' {2,}', ' ', 'g'), ''))"  # inserted as a value

PERSONS_WITH_ADDRESS_SQL = f"""
WITH p AS (
  SELECT {_IDN} AS idn, nombre, row_number() OVER (PARTITION BY {_IDN} ORDER BY fecha_proceso DESC,
         nombre DESC NULLS LAST, dni DESC NULLS LAST, fecha_nac DESC NULLS LAST) AS rn FROM raw_personas
), a AS (
  SELECT {_IDN} AS idn, calle, numero, localidad, cod_postal, row_number() OVER (PARTITION BY {_IDN}
         ORDER BY fecha_proceso DESC, calle DESC NULLS LAST, numero DESC NULLS LAST,
         localidad DESC NULLS LAST, cod_postal DESC NULLS LAST) AS rn FROM raw_domicilios
)
SELECT p.idn AS id_persona, p.nombre, a.calle, a.numero, a.localidad, a.cod_postal
FROM p LEFT JOIN a ON a.idn = p.idn AND a.rn = 1 WHERE p.rn = 1 AND p.idn IS NOT NULL
"""

ADDRESS_ASOF_PERSON_SQL = f"""
WITH p AS (SELECT {_IDN} AS idn, fecha_proceso, nombre FROM raw_personas),
a AS (
  SELECT {_IDN} AS idn, fecha_proceso AS address_date, calle, localidad,
         row_number() OVER (PARTITION BY {_IDN}, fecha_proceso ORDER BY calle DESC NULLS LAST,
         numero DESC NULLS LAST, localidad DESC NULLS LAST, cod_postal DESC NULLS LAST) AS rn
  FROM raw_domicilios
)
SELECT p.idn AS id_persona, p.fecha_proceso, p.nombre, a.calle, a.localidad, a.address_date
FROM p ASOF LEFT JOIN (SELECT * FROM a WHERE rn = 1 AND idn IS NOT NULL) a
  ON a.idn = p.idn AND a.address_date <= p.fecha_proceso
WHERE p.idn IS NOT NULL
"""

ORPHAN_ADDRESSES_SQL = f"""
SELECT * FROM raw_domicilios d
WHERE {_IDN.replace('id_persona', 'd.id_persona')} IS NULL
   OR {_IDN.replace('id_persona', 'd.id_persona')} NOT IN (SELECT {_IDN} FROM raw_personas WHERE {_IDN} IS NOT NULL)
"""

TOWN_ROLLUP_SQL = f"""
SELECT CAST(grouping(town) + grouping(month) AS INTEGER) AS level, town, month,
       count(*) AS n_rows, count(DISTINCT idn) AS n_ids
FROM (SELECT {_TOWN} AS town, substr(fecha_proceso, 1, 6) AS month, {_IDN} AS idn FROM raw_domicilios)
GROUP BY ROLLUP (town, month)
"""

TOP_TOWNS_SQL = f"""
WITH c AS (
  SELECT {_TOWN} AS town, count(DISTINCT {_IDN}) AS n_ids FROM raw_domicilios
  WHERE {_TOWN} IS NOT NULL AND {_IDN} IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_ids DESC, town) AS INTEGER) AS rank, town, n_ids
FROM c ORDER BY n_ids DESC, town LIMIT 10
"""

ADDRESS_MOVES_SQL = f"""
WITH a AS (
  SELECT DISTINCT {_IDN} AS idn, fecha_proceso,
    lower(nullif(regexp_replace(trim(calle), ' {{2,}}', ' ', 'g'), '')) AS c,
    lower(nullif(regexp_replace(trim(numero), ' {{2,}}', ' ', 'g'), '')) AS n,
    lower(nullif(regexp_replace(trim(localidad), ' {{2,}}', ' ', 'g'), '')) AS l
  FROM raw_domicilios
), s AS (
  SELECT idn, fecha_proceso, list_sort(list(coalesce(c, '<null>') || chr(1) || coalesce(n, '<null>') || chr(1)
         || coalesce(l, '<null>'))) AS s
  FROM a WHERE idn IS NOT NULL GROUP BY 1, 2
), q AS (
  SELECT *, lag(s) OVER w AS ps, lag(fecha_proceso) OVER w AS previous_date FROM s
  WINDOW w AS (PARTITION BY idn ORDER BY fecha_proceso)
)
SELECT idn AS id_persona, fecha_proceso, previous_date FROM q WHERE previous_date IS NOT NULL AND s <> ps
"""
