"""Joining rows to facts about their key when a few keys hold much of the rows.

A join on the key alone gathers each key's rows in one task. Here the most
frequent keys, a fixed number, are joined by broadcast where their rows lie;
any other key then has at most one part in that number of all rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_KEYS = 1000


def join_key_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` and ``facts``, which has one row per ``key`` with
    ``size``, how many rows the key has. ``size`` is not returned. Both are read
    more than once, so pass stored tables."""
    frequent = facts.orderBy(F.desc("size"), key).limit(FREQUENT_KEYS)
    near = rows.join(F.broadcast(frequent), key)
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(facts, key)
    return near.unionByName(rest).drop("size")
