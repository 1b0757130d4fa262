"""Compact binary files of token ids, in ascending document order.

Ids are stored in blocks by patched frame of reference: the block's minimum is
subtracted, the rest is packed at the width that holds most of its values, and
the values that need more bits keep their high bits in an exception list. A
dataset has one row per chunk of whole documents, with the index of its blocks'
byte positions, so that any chunk, or any block of it, is read on its own.

A block is: minimum uint32, exceptions uint16, width uint8, a zero byte; the
packed bits as uint64 words; exception places uint16; their high bits uint32.
All numbers are little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.encoding import encode, load_encoder, text_slices

BLOCK = 4096  # ids in a block, a multiple of 64
HEADER = np.dtype([("minimum", "<u4"), ("exceptions", "<u2"), ("width", "u1"), ("zero", "u1")])
CHUNK_SCHEMA = "shard int, chunk int, first_doc_id long, doc_ids array<long>, doc_lengths array<long>, n_ids long, block_starts array<long>, payload binary"


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 k values, packed at `width` bits, as rows of `width` k words."""
    lanes = values.reshape(-1, 64).astype(np.uint64)
    words = np.zeros((len(lanes), width), dtype=np.uint64)
    for lane in range(64):
        word, bit = divmod(lane * width, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(bit)
        if bit + width > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - bit)
    return words.reshape(len(values), -1)


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of `pack_bits`."""
    rows = words.reshape(-1, width)
    lanes = np.empty((len(rows), 64), dtype=np.uint64)
    for lane in range(64):
        word, bit = divmod(lane * width, 64)
        lanes[:, lane] = rows[:, word] >> np.uint64(bit)
        if bit + width > 64:
            lanes[:, lane] |= rows[:, word + 1] << np.uint64(64 - bit)
    return (lanes & np.uint64((1 << width) - 1)).reshape(len(words), -1).astype(np.uint32)


def pack_ids(ids: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """The blocks of `ids` one after another, and where each starts.

    `percentile`: so many of a block's values fit its width.
    """
    if not len(ids):
        return b"", np.zeros(0, dtype=np.int64)
    blocks = np.resize(ids[-1:], -(-len(ids) // BLOCK) * BLOCK).astype(np.uint32)
    blocks[: len(ids)] = ids
    blocks = blocks.reshape(-1, BLOCK)
    minima = blocks.min(axis=1)
    rest = blocks - minima[:, None]
    fitting = np.partition(rest, int((BLOCK - 1) * percentile / 100), axis=1)[:, int((BLOCK - 1) * percentile / 100)]
    widths = np.frexp(fitting.astype(np.float64))[1]  # bits of an integer
    high = rest >> np.minimum(widths, 31).astype(np.uint32)[:, None]
    high[widths == 32] = 0
    packed: list[np.ndarray | None] = [None] * len(blocks)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        for i, words in zip(own.tolist(), pack_bits(rest[own] & np.uint32((1 << width) - 1), width), strict=True):
            packed[i] = words
    out, starts, at = [], [], 0
    for i, width in enumerate(widths.tolist()):
        places = np.flatnonzero(high[i])
        header = np.array([(minima[i], len(places), width, 0)], dtype=HEADER)
        parts = [header.tobytes(), b"" if packed[i] is None else packed[i].tobytes(), places.astype("<u2").tobytes(), high[i][places].astype("<u4").tobytes()]
        starts.append(at)
        at += sum(map(len, parts))
        out += parts
    return b"".join(out), np.array(starts, dtype=np.int64)


def unpack_ids(payload: bytes, starts: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that `pack_ids` stored."""
    out = np.zeros((len(starts), BLOCK), dtype=np.uint32)
    headers = [np.frombuffer(payload, HEADER, 1, s)[0] for s in starts]
    widths = np.array([h["width"] for h in headers], dtype=np.int64)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        words = np.stack([np.frombuffer(payload, "<u8", BLOCK * width // 64, starts[i] + HEADER.itemsize) for i in own])
        out[own] = unpack_bits(words, width)
    for i, h in enumerate(headers):
        if n := int(h["exceptions"]):
            at = int(starts[i]) + HEADER.itemsize + BLOCK * int(h["width"]) // 8
            places = np.frombuffer(payload, "<u2", n, at)
            out[i, places] |= np.frombuffer(payload, "<u4", n, at + 2 * n) << np.uint32(h["width"])
        out[i] += h["minimum"]
    return out.reshape(-1)[:n_ids]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every document and write the ids to the new dataset at `path`.

    Each document's ids are followed by `end_id`, which is all that a null or
    empty text has. Repeated ids of documents are all written, in any order among
    themselves; other columns are left out; an empty table gives an empty dataset.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = encode(load_encoder(tokenizer), part["text"], end_id)
                payload, starts = pack_ids(ids)
                docs = part["doc_id"].to_pylist()
                row = {"shard": shard, "chunk": chunk, "first_doc_id": docs[0], "doc_ids": docs, "doc_lengths": np.diff(bounds), "n_ids": len(ids), "block_starts": starts, "payload": payload}
                chunk += 1
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), CHUNK_TYPES, strict=True)], list(row))

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNK_SCHEMA).write.option("compression", "none").parquet(path)


CHUNK_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), pa.binary()]


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """One row per document of the dataset at `path`, decoded: doc_id, start (ids
    of all documents before it), n_tokens, ids_crc32 (of the ids as little-endian
    uint32) and, unless `keep_ids` is false, ids."""
    stored = spark.read.parquet(path)
    # Positions need only the sizes: per shard, then per chunk within its shard.
    sizes = stored.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shards = sizes.select("shard", (F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")).alias("before"))  # a row for each file
    chunks = stored.select("shard", "chunk", (F.sum("n_ids").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n_ids")).alias("within"))
    starts = chunks.join(shards, "shard").select("shard", "chunk", (F.col("before") + F.col("within")).alias("chunk_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                ids = unpack_ids(row["payload"].as_buffer(), row["block_starts"].values.to_numpy(), row["n_ids"].as_py()).astype("<u4", copy=False)
                lengths = row["doc_lengths"].values
                ends = np.cumsum(lengths.to_numpy())
                begins = ends - lengths.to_numpy()
                crc = [zlib.crc32(memoryview(ids[a:b]).cast("B")) for a, b in zip(begins, ends, strict=True)]
                columns = [row["doc_ids"].values, pa.array(np.full(len(ends), row["shard"].as_py()), pa.int32()), pa.array(np.full(len(ends), row["chunk"].as_py()), pa.int32()), pa.array(begins, pa.int64()), lengths, pa.array(crc, pa.int64())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "chunk", "start", "n_tokens", "ids_crc32", *["ids"] * keep_ids])

    decoded = stored.select("shard", "chunk", "doc_ids", "doc_lengths", "n_ids", "block_starts", "payload").mapInArrow(
        decode, "doc_id long, shard int, chunk int, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * keep_ids)
    return decoded.join(starts, ["shard", "chunk"]).withColumn("start", F.col("start") + F.col("chunk_start")).drop("shard", "chunk", "chunk_start")
