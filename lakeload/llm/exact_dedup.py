"""Exact deduplication of documents with state that never expires.

A stream of fingerprints feeds state kept on disk by RocksDB, keyed by the
digest of the normalised text. For each digest it holds the smallest doc_id, the
file where that document's text lies, and the number of documents. A digest seen
before is only a hit: all bytes of its texts are then compared, so even colliding
digests cannot join different texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.operators.frequent_keys import join_key_facts
from lakeload.workspace import materialise, shared_folder

FILTER_BITS = 1 << 26

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition's store reserves megabytes it may never fill
}


def normalised(text: Column) -> Column:
    """The text with each run of space, tab to carriage return as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_state(fingerprints: str, state: str, changes: str, schema) -> None:
    """Feed the fingerprint files that `state` has not seen; write what changed.

    A later call with the same three folders goes on where this one ended.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.active()
    groups = spark.readStream.schema(schema).parquet(fingerprints).groupBy("digest").agg(
        F.min(F.struct("doc_id", "locator")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (groups.writeStream.outputMode("update").trigger(availableNow=True).option("checkpointLocation", state)
                 .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{changes}/batch={n}")).start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def among_hits(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows of `texts` whose digest is in `hits`, and few others while hits are few.

    A bitmap of fixed size is joined by broadcast, so texts that have no copy are dropped
    where they lie.
    """
    place = F.pmod(F.xxhash64("digest"), F.lit(FILTER_BITS)) + 1
    marks = hits.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    spot = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("bits"), (spot / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return texts.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("part")).filter(F.getbit(byte, (spot % 8).cast("int")) == 1).drop("part", "bits")


def exact_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and its digest.

    Texts are equal when they are identical after `normalised`; of equal texts
    the one with the smallest doc_id stays. Null texts are empty, and all empty
    texts are equal. A doc_id names one document: a row repeated with its id
    counts once. Other columns are left out; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = f"{shared_folder(spark)}/lakeload/dedup-{uuid.uuid4().hex}"
    rows = documents.select("doc_id", digest(normalised(F.col("text"))).alias("digest"), F.input_file_name().alias("locator"))
    rows.dropDuplicates(["doc_id", "digest"]).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    if prints.isEmpty():
        return prints.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    update_state(f"{folder}/fingerprints", f"{folder}/state", f"{folder}/changes", prints.schema)

    # A digest may have changed in several batches; its keeper only gets smaller and its group larger.
    groups = materialise(spark.read.parquet(f"{folder}/changes").groupBy("digest").agg(
        F.min("keeper.doc_id").alias("keep_id"), F.max("group_size").alias("group_size")), "groups")

    # The smallest and the largest text of a digest are one, unless it stands for different texts.
    texts = documents.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    extremes = among_hits(texts, groups.filter("group_size > 1")).groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most"))
    mixed = materialise(extremes.filter("least != most").select("digest"), "mixed")
    facts = groups.join(mixed, "digest", "left_anti").withColumn("size", F.col("group_size"))
    found = join_key_facts(prints.select("doc_id", "digest"), facts, "digest")
    if not mixed.isEmpty():
        parted = materialise(texts.join(mixed, "digest").dropDuplicates(["doc_id", "digest"]), "parted")
        sizes = parted.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        found = found.unionByName(parted.join(sizes, ["digest", "text"]).select(found.columns))
    return found.select("doc_id", "keep_id", "group_size", (F.col("keep_id") == F.col("doc_id")).alias("kept"), "digest")
