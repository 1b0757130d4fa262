"""Exports for people outside the registry: stable pseudonyms instead of names and numbers."""

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.dates import birth_date
from lakeload.functions.text import squeeze_or_null
from lakeload.operators.sinks import export_csv
from lakeload.plans.addresses import persons_with_address
from lakeload.plans.persons import latest_person_record


def keyed_digest(secret: str) -> Callable[[Column], Column]:
    """SHA-256 of the secret, a colon and a number, in hexadecimal.

    The secret travels inside the function that workers run. As a literal in a built-in
    expression, Spark would write it into plans and event logs.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret that is not empty")

    @F.pandas_udf("string")
    def pseudonym(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda n: hashlib.sha256(f"{secret}:{n}".encode()).hexdigest())

    return pseudonym


def export_pseudonymised(personas: DataFrame, domicilios: DataFrame, secret: str, path: str) -> dict[str, str]:
    """Export pseudonym, birth_year and town of every current person as CSV; return the read options.

    A person keeps the pseudonym in every export with the same secret. The folder `path`
    must not exist. Nothing else about a person is written.
    """
    digest = keyed_digest(secret)
    born = latest_person_record(personas).select("id_persona", F.year(birth_date("fecha_nac")).alias("birth_year"))
    people = persons_with_address(personas, domicilios).select("id_persona", F.upper(squeeze_or_null("localidad")).alias("localidad"))
    return export_csv(people.join(born, "id_persona").select(digest(F.col("id_persona")).alias("pseudonym"), "birth_year", "localidad"), path)
