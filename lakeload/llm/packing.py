"""Pack documents into training sequences of one length with little padding.

Documents are tokenised and cut into full sequences and a rest. The rests are
packed over the histogram of their lengths: lengths are placed longest first,
each into the shortest packs with room for it, and equal packs are kept as one
pattern with a count. Only that histogram, at most one row for each length,
reaches the driver. The patterns are then joined back to the pieces by their
rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.encoding import encode, load_encoder, text_slices
from lakeload.workspace import materialise

RANKED_TOGETHER = 500_000


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, longest first, that fit `capacity`, and their counts.

    A pack that takes a piece is now the fullest with room, so it takes as many equal
    ones as fit. Every step uses up a length, all but a few pieces of it, or a group of
    equal packs, so there are at most three patterns for each distinct length and fill,
    however many pieces there are.
    """
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in sorted(histogram, reverse=True):
        left, room = histogram[length], length
        while left:
            while room < capacity and not by_room.get(room):
                room += 1
            pattern, count = by_room[room].popitem() if by_room.get(room) else ((), left)  # else a new pack
            each = min(left, (capacity - sum(pattern)) // length)
            used = min(count, left // each)
            if pattern and count > used:
                by_room[room][pattern] = count - used
            grown = pattern + (length,) * each
            rest = by_room[capacity - sum(grown)]
            rest[grown] = rest.get(grown, 0) + used
            left -= used * each
    return [x for group in by_room.values() for x in group.items()]


def piece_slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset): which pieces of a
    length go where; the piece of rank r is in sequence `first sequence + r - first rank`."""
    used: dict[int, int] = defaultdict(int)
    slots, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, used[length], used[length] + count - 1, sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return slots


def tokenised_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of each document, with its ids as little-endian uint32 bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = encode(load_encoder(tokenizer), part["text"], end_id)
                ids = ids.astype("<u4", copy=False)
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, sizes[doc] - start)
                at = bounds[doc] + start
                body = [memoryview(ids[a:b]).cast("B") for a, b in zip(at, at + length, strict=True)]
                crc = np.fromiter(map(zlib.crc32, body), np.int64, len(body))
                offsets = pa.array(np.concatenate([[0], np.cumsum(length * 4)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc)), *(pa.array(x, pa.int64()) for x in (start, length, crc, sizes[doc])), pa.Array.from_buffers(pa.binary(), len(doc), [None, offsets.buffers()[1], pa.py_buffer(ids)])],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to stored pieces (doc_id, start, length, ...)."""
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(piece_slots(pack_histogram(histogram, capacity)), "length long, low long, high long, first long, offset long")
    # Ranks among pieces of one length: numbered within parts, then shifted by the parts before.
    parts = max(1, sum(histogram.values()) // RANKED_TOGETHER)
    placed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = placed.groupBy("length", "part").count().select(
        "length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start")) - 1)
    return (ranked.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
            .join(F.broadcast(slots), "length").filter("rank between low and high")  # slots: bounded by the capacity
            .withColumn("sequence_id", F.col("first") + F.col("rank") - F.col("low"))
            .drop("part", "rank", "before", "low", "high", "first"))


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, keep_ids: bool = True) -> DataFrame:
    """Tokenise `documents` (doc_id, text) and pack them into sequences of `capacity` ids.

    One row per piece: doc_id, start (ids of its document before it), length,
    ids_crc32, doc_tokens, [ids], sequence_id and offset (its place there). A
    document with more than `capacity` ids is cut; every id lies in one piece.

    A null or empty text is its end id alone. Repeated rows are packed each,
    other columns are left out, and an empty table gives an empty result.
    """
    pieces = tokenised_pieces(documents, tokenizer, end_id, capacity)
    pieces = materialise(pieces if keep_ids else pieces.drop("ids"), "pieces")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids, "sequence_id", "offset"]
    return pack_pieces(pieces, capacity).select(columns)
