"""The best record of every person, and the history of persons and their addresses.

Both read the raw zone and work on id *numbers*, so padded and unpadded spellings meet.
Rows are reduced by aggregations that Spark combines where they lie; what is then put in
order holds one row for each person and date.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lakeload.functions.dates import birth_date, is_calendar_date
from lakeload.functions.numbers import dni_value
from lakeload.functions.text import squeeze_or_null, town_key
from lakeload.plans.curated import CUR_PERSONAS_SQL, TEXT_DUCKDB, cur_personas_columns, dated_query
from lakeload.plans.loads import LoadResult, load_query
from lakeload.plans.persons import DATE, VERSION, numbered
from lakeload.workspace import materialise

PLACE = ("calle", "numero", "localidad")
NO_NAMES = ("null", "nombre pendiente")  # placeholders that senders write for a missing name


def consolidated_persons(personas: DataFrame, history: DataFrame) -> DataFrame:
    """Each person's latest usable name, identity number and birth date, with their dates.

    ``personas`` are raw rows, ``history`` rows of an older curated table. Each field is
    chosen alone, so a later record with missing fields never erases a known value. If a
    date has several values, the one on most rows counts, then the smallest.
    """
    rows = cur_personas_columns(personas).unionByName(
        history.select("id_persona", squeeze_or_null("nombre").alias("nombre"), "dni", "fecha_nac", DATE)).filter("id_persona IS NOT NULL")
    usable = {"nombre": ~F.lower("nombre").isin(*NO_NAMES), "dni": F.col("dni") != 0, "fecha_nac": F.col("fecha_nac").isNotNull()}

    def entry(field: str | None, when: Column) -> Column:
        values = [(F.col(c) if c == field else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in VERSION]
        return F.when(when, F.struct(F.lit(field).cast("string").alias("field"), F.struct(*values).alias("value")))

    # The entry without a field keeps persons of whom nothing usable is known.
    entries = F.array(entry(None, F.lit(True)), *[entry(c, when) for c, when in usable.items()])
    counted = rows.select("id_persona", DATE, F.explode(F.array_compact(entries)).alias("e")).groupBy(
        "id_persona", DATE, "e.field", "e.value").agg(F.count(F.lit(1)).alias("n"))
    smallest = counted.groupBy("id_persona", "field", DATE, "n").agg(F.min("value").alias("value"))
    best = smallest.groupBy("id_persona").agg(*[
        F.max(F.when(F.col("field") == c, F.struct(DATE, "n", F.col(f"value.{c}").alias("value")))).alias(c) for c in VERSION])
    return best.select("id_persona", *[x for c in VERSION for x in (F.col(f"{c}.value").alias(c), F.col(f"{c}.{DATE}").alias(f"{c}_date"))])


def by_date() -> WindowSpec:
    """Each person's rows in the order of their dates."""
    return Window.partitionBy("idn").orderBy(DATE)


def held_rows(personas: DataFrame, domicilios: DataFrame) -> DataFrame:
    """The ``person`` and ``address`` row that held on each date (``idn``, date) with a row in either table.

    Of several rows on one date, the greatest counts on either side.
    """
    one, other = (numbered(df).select("idn", DATE, F.struct(*columns).alias(side))
                  for df, columns, side in ((personas, VERSION, "person"), (domicilios, PLACE + ("cod_postal",), "address")))
    days = one.unionByName(other, allowMissingColumns=True).groupBy("idn", DATE).agg(F.max("person").alias("person"), F.max("address").alias("address"))
    return days.select("idn", DATE, *[F.last(side, ignorenulls=True).over(by_date()).alias(side) for side in ("person", "address")])


def periods(states: DataFrame) -> DataFrame:
    """Each unbroken period of one ``state``: idn, valid_from, valid_to and the state's fields."""
    changes = states.withColumn("before", F.lag("state").over(by_date())).filter(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select("idn", F.col(DATE).alias("valid_from"), F.lead(DATE).over(by_date()).alias("valid_to"), "state.*")


def person_address_timeline(personas: DataFrame, domicilios: DataFrame) -> DataFrame:
    """Every state of a person and their address, with the dates from and to which it was valid.

    A row holds until the person's next one in the same table; ``valid_to`` is NULL for
    the last state.
    """
    typed = held_rows(personas, domicilios).select("idn", DATE, "person.*", "address.*").select("idn", DATE, F.struct(
        F.upper(squeeze_or_null("nombre")).alias("nombre"), dni_value("dni").alias("dni"), birth_date("fecha_nac").alias("fecha_nac"),
        *[F.lower(squeeze_or_null(c)).alias(c) for c in PLACE]).alias("state"))
    return periods(typed).withColumnRenamed("idn", "id_persona")


# Ages are completed years: someone born on 29 February completes one on 1 March in other years.
POPULATION_QUERY = """
SELECT town, CASE WHEN lived >= 0 THEN lived div 100000 * 10 END AS age_group, count(*) AS n_persons
FROM (
  SELECT town, CAST('$FECHA_PROCESO' AS INT) - CAST(date_format(born, 'yyyyMMdd') AS INT) AS lived
  FROM {source} WHERE valid_from <= '$FECHA_PROCESO' AND coalesce(valid_to, '99999999') > '$FECHA_PROCESO'
)
GROUP BY ALL
"""


def residents(personas: DataFrame, domicilios: DataFrame) -> DataFrame:
    """Where each known person lived, from when to when, and their birth date: idn, valid_from, valid_to, born, town."""
    held = held_rows(personas, domicilios).filter("person IS NOT NULL").select("idn", DATE, F.struct(
        birth_date("person.fecha_nac").alias("born"), town_key("address.localidad").alias("town")).alias("state"))
    return periods(held)


def load_population(spark: SparkSession, personas: DataFrame, domicilios: DataFrame, table: str) -> LoadResult:
    """Fill ``table`` with the number of persons by town and age group, as of every stored date.

    The latest rows up to a date count. They are found once for all dates, as periods
    that the dated query then reads. Rows without a real process date take no part.
    """
    personas, domicilios = (df.filter(is_calendar_date(DATE)) for df in (personas, domicilios))
    dates = sorted(r[0] for r in personas.select(DATE).union(domicilios.select(DATE)).distinct().collect())
    view = f"residents_{uuid.uuid4().hex}"
    materialise(residents(personas, domicilios), "residents").createOrReplaceTempView(view)
    try:
        return load_query(spark, dated_query(POPULATION_QUERY, view), table, dates)
    finally:
        spark.catalog.dropTempView(view)


# Reference SQL (DuckDB dialect) stating what the functions return.
_BEST = """
SELECT id_persona, {c}, fecha_proceso AS {c}_date
FROM (SELECT id_persona, {c}, fecha_proceso, count(*) AS n FROM known WHERE {usable} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY id_persona ORDER BY fecha_proceso DESC, n DESC, {c}) = 1
"""
CONSOLIDATED_PERSONS_SQL = f"""
WITH known AS (
  SELECT * FROM ({CUR_PERSONAS_SQL} UNION ALL
    SELECT id_persona, {TEXT_DUCKDB.format(c='nombre')}, dni, fecha_nac, fecha_proceso FROM cur_personas_history)
  WHERE id_persona IS NOT NULL
), names AS ({_BEST.format(c='nombre', usable="lower(nombre) NOT IN ('null', 'nombre pendiente')")}),
numbers AS ({_BEST.format(c='dni', usable='dni <> 0')}),
births AS ({_BEST.format(c='fecha_nac', usable='fecha_nac IS NOT NULL')})
SELECT * FROM (SELECT DISTINCT id_persona FROM known)
LEFT JOIN names USING (id_persona) LEFT JOIN numbers USING (id_persona) LEFT JOIN births USING (id_persona)
"""

_PICKED = """
SELECT CAST(trim(id_persona) AS BIGINT) AS id, * FROM {table} WHERE regexp_full_match(trim(id_persona), '[0-9]{{1,18}}')
QUALIFY row_number() OVER (PARTITION BY id, fecha_proceso ORDER BY {order}) = 1
"""


def _greatest_first(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


PERSON_ADDRESS_TIMELINE_SQL = f"""
WITH picked AS ({_PICKED.format(table='raw_personas', order=_greatest_first(VERSION))}),
person AS ({CUR_PERSONAS_SQL.replace('raw_personas', 'picked')}),
address AS ({_PICKED.format(table='raw_domicilios', order=_greatest_first((*PLACE, 'cod_postal')))}),
days AS (SELECT id_persona AS id, fecha_proceso AS day FROM person UNION SELECT id, fecha_proceso FROM address),
states AS (
  SELECT days.id, day, {{'nombre': upper(nombre), 'dni': dni, 'fecha_nac': fecha_nac,
    {', '.join(f"'{c}': lower({TEXT_DUCKDB.format(c=c)})" for c in PLACE)}}} AS state
  FROM days ASOF LEFT JOIN person ON days.id = person.id_persona AND day >= person.fecha_proceso
  ASOF LEFT JOIN address ON days.id = address.id AND day >= address.fecha_proceso
), changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY id ORDER BY day)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT id AS id_persona, day AS valid_from, lead(day) OVER (PARTITION BY id ORDER BY day) AS valid_to, unnest(state) FROM changes
"""

_AS_OF = """
SELECT r.* REPLACE (day AS fecha_proceso), CAST(trim(id_persona) AS BIGINT) AS id FROM days JOIN {table} r ON r.fecha_proceso <= day
WHERE regexp_full_match(trim(id_persona), '[0-9]{{1,18}}') AND r.fecha_proceso IN (SELECT day FROM days)
QUALIFY row_number() OVER (PARTITION BY day, CAST(trim(id_persona) AS BIGINT) ORDER BY r.fecha_proceso DESC, {order}) = 1
"""
POPULATION_SQL = f"""
WITH days AS (
  SELECT fecha_proceso AS day FROM (SELECT fecha_proceso FROM raw_personas UNION SELECT fecha_proceso FROM raw_domicilios)
  WHERE strftime(try_strptime(fecha_proceso, '%Y%m%d'), '%Y%m%d') = fecha_proceso
), picked AS ({_AS_OF.format(table='raw_personas', order=_greatest_first(VERSION))}),
person AS ({CUR_PERSONAS_SQL.replace('raw_personas', 'picked')}),
address AS ({_AS_OF.format(table='raw_domicilios', order=_greatest_first((*PLACE, 'cod_postal')))}),
aged AS (
  SELECT lower({TEXT_DUCKDB.format(c='localidad')}) AS town, person.fecha_proceso, CAST(person.fecha_proceso[:4] AS INT) - year(fecha_nac)
    - CAST(person.fecha_proceso[5:] < strftime(fecha_nac, '%m%d') AS INT) AS age
  FROM person LEFT JOIN address ON person.id_persona = address.id AND person.fecha_proceso = address.fecha_proceso
)
SELECT town, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_group, count(*) AS n_persons, fecha_proceso FROM aged GROUP BY ALL
"""
