"""Ranked lexical search: the best documents for each item by the terms they share.

Documents are reduced once to how often they hold each term that any item asks for.
For one item, a block of documents is grouped by which of its terms they hold, as a
bit mask. A mask bounds the score of every document in its group, so masks are
evaluated from the highest bound down, until no further group can reach the best few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.encoding import text_slices
from lakeload.llm.words import LOWER, text_bytes
from lakeload.workspace import materialise

IS_TERM = np.zeros(256, dtype=bool)  # ASCII letters and digits, and every byte of other characters
for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    IS_TERM[low:high] = True

TERMS_TOGETHER = 20_000  # terms of the items that share one pass over the documents
CELLS = 1 << 23  # terms times documents of one block
FIRST_LOOK = 64  # documents scored before the bar is raised for the first time


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, A-Z in lower case, and how many each text has."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = IS_TERM[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]  # a text's first byte starts a term even if the text before ended in one
    starts = np.flatnonzero(first)
    bounds = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, np.count_nonzero(inside))
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
    return terms, np.diff(np.searchsorted(starts, offsets))


def item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term)``, each term once for an item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                terms, counts = split_terms(part["text"])
                yield pa.RecordBatch.from_arrays([part["item_id"].take(pa.array(np.repeat(np.arange(len(counts)), counts))), terms.cast(pa.binary())], ["item_id", "term"])

    return items.filter("item_id is not null").select("item_id", "text").mapInArrow(split, "item_id long, term binary").distinct()


def count_terms(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """For each document its number of terms, and which of the `vocabulary` it holds how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for part in text_slices(batch):
                terms, lengths = split_terms(part["text"])
                place = pc.fill_null(pc.index_in(terms, wanted), -1).to_numpy(zero_copy_only=False)
                known = place >= 0
                held, times = np.unique(np.repeat(np.arange(len(lengths)), lengths)[known] * len(wanted) + place[known], return_counts=True)
                bounds = pa.array(np.searchsorted(held, np.arange(len(lengths) + 1) * len(wanted)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(bounds, pa.array(held % len(wanted), pa.int32())), pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64()))],
                    ["doc_id", "length", "terms", "times"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, length long, terms array<int>, times array<long>")


def group_by_mask(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the columns of a boolean matrix that are equal: one column of each group, and every column's group."""
    packed = np.packbits(present, axis=0)
    words = np.zeros((present.shape[1], -(-len(packed) // 8) * 8), dtype=np.uint8)
    words[:, :len(packed)] = packed.T
    words = words.view(np.uint64)
    _, example, group = np.unique(words[:, 0], return_index=True, return_inverse=True)
    for more in words.T[1:]:
        _, part = np.unique(more, return_inverse=True)
        _, example, group = np.unique(group * len(part) + part, return_index=True, return_inverse=True)
    return example, group


class Best:
    """The k highest scores of one item so far; ties go to the smaller doc_id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def bar(self) -> int:
        """A document below this score cannot enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.bar
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[first], ids[first]


def search_block(best: Best, impacts: np.ndarray, weights: np.ndarray, ids: np.ndarray) -> None:
    """Offer a block of documents to an item. `impacts` has a row for each of the item's terms."""
    example, group = group_by_mask(impacts > 0)
    limit = (weights * impacts.max(axis=1)) @ (impacts[:, example] > 0)
    order = np.argsort(-limit[group], kind="stable")
    limits = limit[group[order]]
    at, step = 0, FIRST_LOOK
    while at < len(order) and limits[at] >= best.bar:
        upto = min(at + step, int(np.searchsorted(-limits, -best.bar, side="right")))
        chosen = order[at:upto]
        best.add(weights @ impacts[:, chosen], ids[chosen])
        at, step = upto, 4 * step


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` highest-scoring `documents` (doc_id, text) for each of `items` (item_id, text).

    Returns item_id, rank from 1, doc_id and score, a whole number above 0; equal scores
    go by ascending doc_id, and an item gets fewer rows if fewer documents share a term
    with it. The score adds, for each of the item's terms once, its weight (the rarer
    the higher) times a saturating share of its occurrences, which counts less in long
    documents. Null and empty texts have no terms and match nothing. Every row of
    `documents` is a document of its own; items repeated with their id are one, and an
    item without an id is left out. Texts of any length are counted whole. Other
    columns are ignored; an empty table on either side gives an empty result.
    """
    spark = documents.sparkSession
    asked = materialise(item_terms(items), "item-terms")
    passes = -(-asked.count() // TERMS_TOGETHER)
    found = [search_items(documents, asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), k) for i in range(passes)]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    some = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(F.desc("score"), "doc_id")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    every = every.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= k)  # many tasks narrow an item's rows down first
    return every.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_items(documents: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``(item_id, doc_id, score)``: each task's best documents for about `TERMS_TOGETHER` terms of items."""
    spark = documents.sparkSession
    pairs = asked.toArrow().combine_chunks()
    if not pairs.num_rows:
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    coded = pairs["term"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    places, vocabulary = coded.indices.to_numpy(), coded.dictionary
    postings = materialise(count_terms(documents, vocabulary), "postings")
    total = postings.agg(F.count_if(F.col("length") > 0).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term asked for
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    order = np.argsort(item_ids := pairs["item_id"].to_numpy(), kind="stable")
    owners, begins = np.unique(item_ids[order], return_index=True)
    shared = spark.sparkContext.broadcast((weights, owners, np.split(places[order], begins[1:])))
    n_documents, n_terms = total.documents, max(1, total.terms)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, owners, terms = shared.value
        best = [Best(k) for _ in owners]
        for batch in batches:
            for at in range(0, batch.num_rows, max(64, CELLS // len(weights))):
                part = batch.slice(at, max(64, CELLS // len(weights)))
                ids, lengths = part["doc_id"].to_numpy(), part["length"].to_numpy()
                column = np.repeat(np.arange(len(ids)), part["terms"].value_lengths().to_numpy())
                times = part["times"].flatten().to_numpy()
                burden = 10 + 90 * lengths * n_documents // n_terms
                impacts = np.zeros((len(weights), len(ids)), dtype=np.int32)
                impacts[part["terms"].flatten().to_numpy(), column] = 1_000_000_000 * times // (1000 * times + 8 * burden[column])
                for held, mine in zip(best, terms, strict=True):
                    search_block(held, impacts[mine], weights[mine], ids)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(owners, [len(b.ids) for b in best])), pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))], ["item_id", "doc_id", "score"])

    return materialise(postings.mapInArrow(rank, "item_id long, doc_id long, score long"), "ranked")
