"""Exact similarity join of documents on the Jaccard similarity of word n-grams.

Signatures follow PartEnum. Sets are grouped into bands of similar size; within
a band the threshold bounds in how many elements two linked sets can differ. The
feature domain is cut into so many partitions that linked sets differ in at most
one element of some partition; each partition is cut again in three, and the
pairs of thirds are enumerated. Linked sets then share at least one signature.

Shared signatures only propose pairs. A parity sketch, one bit for each bin of
elements, gives an exact lower bound of the difference and drops most of them;
the rest is decided on the sets themselves. Documents that share a signature are
first tested against its first document, and then only those still in different
components against each other, so a large group of copies never becomes all its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.encoding import text_slices
from lakeload.llm.words import grams, hash_words, mix
from lakeload.operators.components import connected_components
from lakeload.workspace import materialise

BAND_RATIO = 1.5
SPARE = 2  # more partitions than needed, so that empty ones rarely have to count as agreeing
PAIRS_TOGETHER = 50_000  # pairs whose sketches are compared at once
SKETCH_WORDS = 1 << 20  # and words of their sketches
ID_BITS = 1 << 26
TOGETHER = 4096  # sets of one signature compared in one task
PAIRS_EACH = 4  # pairs for each compared set that are checked at once

SETS = "doc_id long, n long, set_id long, signatures array<long>, sketch binary"


@dataclass(frozen=True)
class Similarity:
    """Links sets when 100 * intersection >= percent * union of their n-word shingles."""

    words: int = 5
    percent: int = 80

    def difference(self, total):
        """The most elements in which two linked sets with `total` elements in all can differ."""
        return total * (100 - self.percent) // (100 + self.percent)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes. A text with fewer words is
    one shingle; a text without words has none."""
    found = hash_words(texts)
    runs = grams(found.hashes, words)
    out = []
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(np.unique(runs[a : b - words + 1]))
        else:
            out.append(mix(grams(found.hashes[a:b], b - a) + np.uint64(b - a)) if b > a else found.hashes[:0])
    return out


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Parities of the elements in each bin; one or two bins for each element, a power of two, so that it folds to any smaller one."""
    bits = max(256, 1 << int(len(hashes) - 1).bit_length())
    bins = (hashes & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(bins, minlength=bits) & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def fold(sketch: np.ndarray, length: int) -> np.ndarray:
    """The parity sketch of the same set with fewer bins."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, length), axis=0)


def band_tops(most: int) -> list[int]:
    """The largest size of each band, up to the one that holds `most`."""
    tops = [4]
    while tops[-1] < most:
        tops.append(int(tops[-1] * BAND_RATIO) + 1)
    return tops


def signatures(hashes: np.ndarray, like: Similarity) -> np.ndarray:
    """The set's signatures in its own band and, if linked sets may be there, the next."""
    size, out = len(hashes), []
    tops = band_tops(size * 100 // like.percent)
    mixed = mix(hashes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    own = next(i for i, top in enumerate(tops) if size <= top)
    for band in range(own, len(tops)):
        parts = like.difference(2 * tops[band]) // 2 + 1 + SPARE
        edges = np.arange(1, 3 * parts, dtype=np.float64) * (2.0**64 / (3 * parts))
        cuts = np.concatenate([[0], np.searchsorted(hashes, edges.astype(np.uint64)), [size]])
        thirds = (sums[cuts[1:]] - sums[cuts[:-1]]).reshape(parts, 3)
        counts = np.diff(cuts).reshape(parts, 3)
        pairs = thirds.sum(axis=1, dtype=np.uint64)[:, None] - thirds
        filled = counts.sum(axis=1)[:, None] > counts
        if (~filled.all(axis=1)).sum() > SPARE:  # else some agreeing partition has elements in every pair of thirds
            filled[:] = True
        places = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + np.uint64(band << 40)
        out.append(mix(pairs + mix(places + np.uint64(1)))[filled] >> np.uint64(16))  # 48 bits: they only propose pairs
    return np.concatenate(out)


def describe_sets(documents: DataFrame, like: Similarity) -> DataFrame:
    """Size, identity, signatures and sketch of every document's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part["text"], like.words)
                marks = [signatures(s, like) if len(s) else s for s in sets]
                ids = [int(mix(mix(s) + np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                bounds = pa.array(np.concatenate([[0], np.cumsum([len(m) for m in marks])]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(marks).view(np.int64))), pa.array([parity_sketch(s).tobytes() if len(s) else b"" for s in sets], pa.binary())],
                    ["doc_id", "n", "set_id", "signatures", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(describe, SETS)


def run_pairs(runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places with the same value in the sorted `runs`, a part at a time."""
    left, apart = np.arange(len(runs)), 1
    while len(left := left[: np.searchsorted(left, len(runs) - apart)]):
        left = left[runs[left] == runs[left + apart]]
        yield left, left + apart
        apart += 1


def near_sketches(sketches: list[np.ndarray], n: np.ndarray, i: np.ndarray, j: np.ndarray, like: Similarity) -> np.ndarray:
    """Which pairs of places (i, j) have sketches that allow a link."""
    least = np.minimum(*(np.array([len(sketches[x]) for x in side.tolist()], dtype=np.int64) for side in (i, j)))
    good = np.zeros(len(i), dtype=bool)
    for length in np.unique(least).tolist():
        every = np.flatnonzero(least == length)
        for at in range(0, len(every), step := max(1, SKETCH_WORDS // length)):
            some = every[at : at + step]
            rows, place = np.unique(np.concatenate([i[some], j[some]]), return_inverse=True)
            block = np.stack([fold(sketches[r], length) for r in rows.tolist()])
            apart = np.bitwise_count(block[place[: len(some)]] ^ block[place[len(some) :]]).sum(axis=1, dtype=np.int64)
            good[some] = apart <= like.difference(n[i[some]] + n[j[some]])
    return good


def may_link(rows: pa.Table, like: Similarity) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of `rows` of one group whose labels differ and whose sizes and sketches
    allow a link. rows: group, low, high, block, n, label, sketch; sorted by group."""
    sketches = [np.frombuffer(s, np.uint64) for s in rows["sketch"].to_pylist()]
    n, label, block = (rows[c].to_numpy() for c in ("n", "label", "block"))
    within = rows["low"].to_numpy() == rows["high"].to_numpy()
    waiting, held = [], 0
    for i, j in chain(run_pairs(rows["group"].to_numpy()), [(None, None)]):
        if i is not None:
            good = (label[i] != label[j]) & (within[i] | (block[i] != block[j])) & (100 * np.minimum(n[i], n[j]) >= like.percent * np.maximum(n[i], n[j]))
            waiting.append((i[good], j[good]))
            held += int(good.sum())
        if held > PAIRS_TOGETHER or (i is None and held):
            left, right = (np.concatenate(side) for side in zip(*waiting, strict=True))
            near = near_sketches(sketches, n, left, right, like)
            yield left[near], right[near]
            waiting, held = [], 0


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The sorted rows in tables that never part rows with an equal key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if len(keys) and held and keys[-1] != held[-1][key][-1].as_py():
            cut = int(np.searchsorted(keys, keys[-1]))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = [batch.slice(cut)]
        elif len(keys):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


PAIR_SCHEMA = "a long, b long"
NEAR_SCHEMA = "a long, b long, unfinished long"


def still_apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members (signature, doc_id) of signatures whose documents are not yet in
    one component, with their component as `label` and the signature's `size`."""
    whole = Window.partitionBy("signature")
    labelled = members.select("signature", "doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("signature", "doc_id", F.coalesce("component", "doc_id").alias("label"))
    return labelled.select("*", F.count(F.lit(1)).over(whole).alias("size"), F.min("label").over(whole).alias("lowest"), F.max("label").over(whole).alias("highest")).filter(
        "lowest < highest").drop("lowest", "highest")


def near_pairs(apart: DataFrame, sets: DataFrame, like: Similarity, every: bool) -> DataFrame:
    """Pairs of documents that share a signature, lie in different components and
    may be linked by their sketches. Where they are many, and not `every` pair is asked for,
    only one for each document is given, which joins most of a large group's components;
    rows without a pair then name the signatures left `unfinished`.
    Members of a very common signature are dealt to pairs of blocks, so no task holds
    more than two blocks of sketches."""
    dealt = (apart.withColumn("blocks", F.ceil(F.col("size") / TOGETHER).cast("int"))
             .withColumn("block", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("signature", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "label")
             .withColumn("group", F.xxhash64("signature", "low", "high"))
             .join(sets.select("doc_id", "n", "sketch"), "doc_id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "group"):
            ids, marks = rows["doc_id"].to_numpy(), rows["signature"].to_numpy()
            found, held = [np.zeros((0, 2), np.int64)], [marks[:0]]
            for i, j in may_link(rows, like):
                if len(i):
                    found.append(np.unique(np.stack([np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])], axis=1), axis=0))
                    held.append(np.unique(marks[i]))
            pairs, left = np.unique(np.concatenate(found), axis=0), marks[:0]
            if not every and len(pairs) > PAIRS_EACH * len(ids):
                pairs, left = pairs[np.unique(pairs[:, 1], return_index=True)[1]], np.unique(np.concatenate(held))
            none = [pa.nulls(len(side), pa.int64()) for side in (left, pairs)]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(pairs[:, 0]), none[0]]), pa.concat_arrays([pa.array(pairs[:, 1]), none[0]]),
                                              pa.concat_arrays([none[1], pa.array(left)])], ["a", "b", "unfinished"])

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(compare, NEAR_SCHEMA).distinct()


def id_filter(ids: DataFrame) -> np.ndarray:
    """Bits that are set for every doc_id of `ids`, and for few others while those are few."""
    place = F.pmod("doc_id", F.lit(ID_BITS)) + 1
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()  # ID_BITS at most
    out = np.zeros(ID_BITS // 8, dtype=np.uint8).reshape(-1, 4096)
    for part, bits in maps:
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def linked_pairs(pairs: DataFrame, documents: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) that the shingle sets of their documents link."""
    pairs = materialise(pairs, "pairs")
    # A filter of fixed size picks the documents, so that their texts need no shuffle.
    wanted = pairs.sparkSession.sparkContext.broadcast(id_filter(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.mod(batch["doc_id"].to_numpy(), ID_BITS)
            for part in text_slices(batch.filter(pa.array((wanted.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))):
                sets = [s.view(np.int64) for s in shingle_sets(part["text"], like.words)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    sets = materialise(documents.select("doc_id", "text").filter("doc_id is not null").mapInArrow(lay_out, "doc_id long, shingles array<long>"), "shingles")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * common >= like.percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def similar_documents(documents: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest
    doc_id that links reach from it, itself included.

    A null text, or one without words, has no shingles and is linked with nothing.
    A text shorter than a shingle is one shingle. A doc_id names one document:
    repeated rows are returned as often as given. Other columns are left out; an
    empty table gives an empty result.
    """
    sets = materialise(describe_sets(documents, like), "sets")
    copies = sets.filter("n > 0").groupBy("n", "set_id").agg(F.min("doc_id").alias("first"))
    same = sets.select("doc_id", "n", "set_id").join(copies, ["n", "set_id"]).filter("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))

    whole = Window.partitionBy("signature")
    marked = sets.select("doc_id", F.explode("signatures").alias("signature"))
    # A signature is renamed after its documents: near copies share hundreds that all have the same ones, and one of those is enough.
    shared = marked.select(F.bit_xor(F.xxhash64("doc_id")).over(whole).alias("signature"), "doc_id", F.min("doc_id").over(whole).alias("first"), F.count(F.lit(1)).over(whole).alias("size")).filter("size > 1")
    # Of equal sets only the first is compared; it is also the first in each signature they share.
    shared = shared.join(same.select(F.col("b").alias("doc_id")), "doc_id", "left_anti").groupBy("doc_id", "signature").agg(F.min("first").alias("first"), F.max("size").alias("size"))
    shared = materialise(shared, "shared")

    # First round: every document against the first one of each of its signatures.
    slim = sets.select("doc_id", "n", "set_id", "sketch")
    pairs = shared.filter("first != doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    pairs = (pairs.join(slim.select(*(F.col(c).alias(f"{c}_a") for c in slim.columns)).withColumnRenamed("doc_id_a", "a"), "a")
             .join(slim.select(*(F.col(c).alias(f"{c}_b") for c in slim.columns)).withColumnRenamed("doc_id_b", "b"), "b")
             .filter("set_id_a != set_id_b").filter(100 * F.least("n_a", "n_b") >= like.percent * F.greatest("n_a", "n_b")))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = [np.frombuffer(x, np.uint64) for side in ("sketch_a", "sketch_b") for x in batch[side].to_pylist()]
            sizes = np.concatenate([batch["n_a"].to_numpy(), batch["n_b"].to_numpy()])
            places = np.arange(batch.num_rows)
            good = near_sketches(sketches, sizes, places, places + batch.num_rows, like)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    pairs = pairs.select("a", "b", "sketch_a", "sketch_b", "n_a", "n_b").mapInArrow(near, PAIR_SCHEMA)
    links = materialise(linked_pairs(pairs, documents, like).union(same), "links")

    # Then what shares a signature and is still apart. Signatures with very many pairs begin with one partner for each document.
    apart = shared.filter("size > 2")  # of two, one was the first
    for every in (False, True):
        apart = materialise(still_apart(apart, connected_components(links)), "apart")
        found = materialise(near_pairs(apart, sets, like, every), "near")
        links = materialise(links.union(linked_pairs(found.filter("a is not null").select("a", "b"), documents, like)), "links")
        left = found.filter("unfinished is not null").select(F.col("unfinished").alias("signature"))
        if left.isEmpty():
            break
        apart = apart.join(left, "signature", "left_semi")
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    return sets.select("doc_id", F.col("n").alias("n_shingles")).join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
