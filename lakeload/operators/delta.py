"""Incremental ("delta") filters: keep only rows a table has not seen.

History is the whole target table, every partition included. Duplicates
inside a batch all survive; a known key is never inserted again, so a value
that goes A -> B -> A is not inserted at the return to A.

Keys compare null-safely (NULL equals NULL) unless a sentinel is given, in
which case NULL keys are first replaced by that text on both sides, so NULL
also matches that literal text (the classic "nvl(key, 'null')" comparison).

Both filters are one anti-join against the distinct history keys, planned by
Spark as a broadcast or shuffled hash join; AQE splits skewed key partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_TOGETHER = 500_000


KEY = "__key"


def _fields(keys: list[str], null_sentinel: str | None) -> list[Column]:
    values = [F.col(k) if null_sentinel is None else F.coalesce(F.col(k).cast("string"), F.lit(null_sentinel)) for k in keys]
    return [v.alias(k) for k, v in zip(keys, values)]


def _matching(df: DataFrame, known: DataFrame, fields: list[Column], keep: list[str], how: str) -> DataFrame:
    """Semi- or anti-join of ``df`` with ``known``, whose only column KEY is a struct like ``fields``.

    As one column a key is never NULL, and NULL fields inside it are equal. Columns
    not in ``keep`` travel inside the key only.
    """
    packed = df.select(*keep, F.struct(*fields).alias(KEY))
    return packed.join(known, KEY, how).select(*[c if c in keep else F.col(f"{KEY}.{c}").alias(c) for c in df.columns])


def tasks_for(spark: SparkSession, n_rows: int) -> int | None:
    """Tasks among which ``n_rows`` keys are dealt, or None where Spark's own number is enough.

    A fixed number of tasks would need more memory for each as a table grows. Of the
    session's shuffle partitions AQE may leave no more than there are cores.
    """
    tasks = -(-n_rows // ROWS_TOGETHER)
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return tasks if tasks > usual else None


def _dealt(df: DataFrame, tasks: int | None) -> DataFrame:
    return df if tasks is None else df.repartition(tasks, KEY)


def resolve_keys(keys: str | list[str], data_columns: list[str]) -> list[str]:
    """``"*"`` means every data column; otherwise the listed columns, checked."""
    if keys == "*" or keys == ["*"]:
        return list(data_columns)
    keys = [keys] if isinstance(keys, str) else list(keys)
    unknown = [k for k in keys if k not in data_columns]
    if unknown or not keys:
        raise ValueError(f"delta keys {unknown or keys} are not data columns {data_columns}")
    return keys


def new_rows(incoming: DataFrame, existing: DataFrame, keys: list[str],
             null_sentinel: str | None = None, tasks: int | None = None) -> DataFrame:
    """Rows of ``incoming`` whose key is in no row of ``existing``."""
    fields = _fields(keys, null_sentinel)
    hist = _dealt(existing.select(F.struct(*fields).alias(KEY)), tasks).distinct()
    keep = [c for c in incoming.columns if null_sentinel is not None or c not in keys]
    return _matching(incoming, hist, fields, keep, "left_anti")


def first_seen(incoming: DataFrame, existing: DataFrame | None, keys: list[str], order: str,
               null_sentinel: str | None = None, tasks: int | None = None) -> DataFrame:
    """Batched multi-date delta.

    ``order`` is the batch ordinal of each incoming row (its date's position in
    the requested list). A row is kept when its key is absent from
    ``existing`` and no row of an earlier ordinal has the same key, which is
    exactly what loading the batches one after another would insert. All rows
    of a new key in its first batch are kept, repeats included.

    The earliest ordinal per key is an aggregation (combined map-side, so a
    hot key costs one row per task), joined back with a semi-join on
    ``(key, ordinal)``. ``tasks`` comes from ``tasks_for``. ``existing=None`` means the anti-join was already
    applied to ``incoming``.
    """
    candidates = incoming if existing is None else new_rows(incoming, existing, keys, null_sentinel, tasks)
    fields = _fields(keys, null_sentinel)
    firsts = candidates.select(*fields, F.col(order).alias(order)).groupBy(*keys).agg(F.min(order).alias(order))
    firsts = _dealt(firsts.select(F.struct(*keys, order).alias(KEY)), tasks)
    keep = [c for c in candidates.columns if null_sentinel is not None or c not in (*keys, order)]
    return _matching(candidates, firsts, [*fields, F.col(order)], keep, "left_semi")
