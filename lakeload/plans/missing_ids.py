"""Finding the person behind records that came without an id.

The first key, the identity number, decides if anybody has it; only then does the second,
name and birth date, count. Both are matched with facts about each key instead of
with all its persons, and frequent keys are joined where their rows lie, so a very
common name fills no task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.dates import birth_date
from lakeload.functions.numbers import dni_number, id_number
from lakeload.functions.text import name_key
from lakeload.operators.frequent_keys import join_key_facts
from lakeload.workspace import materialise

PLACEHOLDER_NAME = "NOMBRE PENDIENTE"


def with_owner(rows: DataFrame, persons: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by whether `persons` has an id for their `key`.

    Returns the rows found, with the number of ids and the id if it is the only one,
    and the others.
    """
    owners = persons.filter(F.col(key).isNotNull()).groupBy(key, "idn").count().groupBy(key).agg(
        F.count("idn").alias("n_candidates"), F.min("idn").alias("first"),
        F.coalesce(F.sum(F.when(F.col("idn").isNull(), F.col("count"))), F.lit(0)).alias("size"))  # rows to be matched
    joined = materialise(join_key_facts(rows.filter(F.col(key).isNotNull()), materialise(owners.filter("size > 0"), "owners"), key), "matched")
    found = joined.filter("n_candidates > 0").withColumn("id_persona", F.when(F.col("n_candidates") == 1, F.col("first")))
    others = joined.filter("n_candidates = 0").select(*rows.columns).unionByName(rows.filter(F.col(key).isNull()))
    return found.drop("first"), others


def recover_missing_ids(personas: DataFrame) -> DataFrame:
    """Every record without an id number, with the person it belongs to if that is certain.

    Candidates are the persons with the record's identity number; if there are none,
    those with its name and birth date. n_candidates counts them, and id_persona is set
    if there is exactly one. Case, accents and spaces of names make no difference;
    placeholder names and numbers match nobody.
    """
    name = name_key("nombre")
    who = F.when((name != "") & (name != PLACEHOLDER_NAME) & birth_date("fecha_nac").isNotNull(), F.struct(name.alias("name"), birth_date("fecha_nac").alias("born")))
    persons = materialise(personas.select(
        "nombre", "dni", "fecha_nac", "fecha_proceso", id_number("id_persona").alias("idn"), dni_number("dni").alias("number"), who.alias("who")), "persons")
    by_number, rest = with_owner(persons.filter("idn is null").drop("idn"), persons, "number")
    by_name, nobody = with_owner(rest, persons, "who")
    nobody = nobody.withColumn("n_candidates", F.lit(0).cast("long")).withColumn("id_persona", F.lit(None).cast("long"))
    columns = ["nombre", "dni", "fecha_nac", "fecha_proceso", "id_persona", "n_candidates"]
    return by_number.select(columns).union(by_name.select(columns)).union(nobody.select(columns))
