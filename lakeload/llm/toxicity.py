"""Toxicity scores of documents that see through disguised words.

Words may be disguised by look-alike signs (1d10t), by spacing (i d i o t,
i.d.i.o.t) or by repeated letters (idiiiot). Each suspicious word becomes a
lattice of the letters its signs may stand for, and Viterbi decoding under a
character trigram model of the whole corpus restores the likeliest spelling.

Restored words are scored by their character 5-grams: the evidence for each gram
is the lower bound of its log-odds between toxic and clean labelled documents. A
logistic model turns a document's strongest words into a score from 0 to 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.encoding import text_slices
from lakeload.llm.words import grams, hash_words
from lakeload.workspace import materialise

# Letters that signs commonly stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
SEPARATORS = "._-*~'`^/\\,:; "
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in "@$") + "…“”„«»¿¡"
SUSPICIOUS = re.compile(r"[^\W\d_].*[0-9@$!|+€._\-*~'`^/\\,:; ]|[0-9@$!|+€].*[^\W\d_]|([^\W\d_])\1\1")
SPACED = 3  # so many single characters in a row may be one word

LETTERS = 28  # a-z, any other letter, and the edge of a word
EDGE, OTHER = 0, 27
CODES = np.full(256, EDGE, dtype=np.int64)
CODES[97:123] = np.arange(1, 27)
CODES[128:] = OTHER
GRAM, BUCKETS = 5, 1 << 20
SWAP_COST, DROP_COST = 1.0, 0.5


@dataclass
class Model:
    """spelling: log-probabilities of letter trigrams; evidence: of each 5-gram
    bucket; weights: of the logistic model over `document_features`."""

    spelling: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray


def letter_trigrams(documents: DataFrame) -> np.ndarray:
    """Log-probability of each letter after two others, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                codes = CODES[hash_words(part["text"]).data]
                total += np.bincount(codes[:-2] * LETTERS**2 + codes[1:-1] * LETTERS + codes[2:], minlength=LETTERS**3) if len(codes) > 2 else 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    rows = documents.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n")).collect()  # LETTERS**3 rows at most
    counts = np.full(LETTERS**3, 0.1)
    for code, n in rows:
        counts[code] += n
    counts = counts.reshape(-1, LETTERS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).ravel()


def restore(word: str, spelling: np.ndarray) -> str:
    """The likeliest spelling of a disguised word; separators and digits that stand for no letter go."""
    codes = {c: ord(c) - 96 if "a" <= c <= "z" else OTHER for c in {*word, *"".join(LOOKALIKES.values())}}
    paths = {(EDGE, EDGE, ""): (0.0, "")}  # two last codes and the last letter
    for c in word:
        steps: dict[tuple[int, int, str], tuple[float, str]] = {}

        def offer(key, score, text, steps=steps):
            if key not in steps or score > steps[key][0]:
                steps[key] = (score, text)

        options = [(c, 0.0)] if c.isalpha() else [(x, SWAP_COST) for x in LOOKALIKES.get(c, "")]
        for (a, b, last), (score, text) in paths.items():
            if c in SEPARATORS or not options:
                offer((a, b, last), score - DROP_COST, text)
            for x, cost in options:
                offer((b, codes[x], x), score - cost + spelling[a * LETTERS**2 + b * LETTERS + codes[x]], text + x)
                if x == last:  # a letter said again
                    offer((a, b, last), score - cost - DROP_COST, text)
        paths = steps
    return max((score + spelling[a * LETTERS**2 + b * LETTERS + EDGE], text) for (a, b, _), (score, text) in paths.items())[1]


def restored_words(texts: pa.Array, spelling: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of the texts as they are to be scored, the place there of each
    word of the texts, and the bounds of the texts' words."""
    found = hash_words(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    _, first, places = np.unique(found.hashes, return_index=True, return_inverse=True)
    raw = found.data.tobytes()
    words = [raw[a:b].decode().strip(EDGES) for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist(), strict=True)]
    words = [restore(w, spelling) if SUSPICIOUS.search(w) else w for w in words]
    # Runs of single characters are read as one word, which takes the place of the first.
    single = np.concatenate([[False], found.ends - found.starts == 1, [False]])
    begins, ends = np.flatnonzero(single[1:] & ~single[:-1]), np.flatnonzero(single[:-1] & ~single[1:])
    for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
        for low, high in zip([a, *found.bounds[(found.bounds > a) & (found.bounds < b)]], [*found.bounds[(found.bounds > a) & (found.bounds < b)], b], strict=True):
            if high - low >= SPACED:
                places[low] = len(words)
                words.append(restore(raw[found.starts[low] : found.ends[high - 1]].decode(), spelling))
    return words, places, found.bounds


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words' 5-grams, edges included, and where each word's start."""
    flat = np.frombuffer("".join(f"\x02{w}\x03\x03\x03\x03" for w in words).encode(), np.uint8)
    starts = np.flatnonzero(flat == 2)
    hashed = grams(flat.astype(np.uint64), GRAM)
    inside = np.flatnonzero(flat[GRAM - 2 : len(hashed) + GRAM - 2] != 3)  # at most one end mark
    inside = np.union1d(inside, starts)
    return (hashed[inside] % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(inside, starts)


def document_features(texts: pa.Array, model: Model) -> np.ndarray:
    """For each text: the strongest word's evidence, the next strongest different
    word's, and the share of words that are nearly as strong."""
    words, places, bounds = restored_words(texts, model.spelling)
    out = np.zeros((len(texts), 3))
    if not words:
        return out
    buckets, starts = word_grams(words)
    strength = np.maximum(np.maximum.reduceat(model.evidence[buckets], starts), 0)[places]
    some = np.flatnonzero(np.diff(bounds))
    top = np.maximum.reduceat(strength, bounds[some])
    count = np.diff(bounds)[some]
    best = np.repeat(top, count)
    out[some, 0] = top
    out[some, 1] = np.maximum.reduceat(np.where(strength < best, strength, 0), bounds[some])
    out[some, 2] = np.log1p(np.add.reduceat((strength > 0.7 * best) & (strength > 0), bounds[some]) / np.sqrt(count))
    return out


def gram_evidence(labelled: DataFrame, spelling: np.ndarray) -> np.ndarray:
    """Lower bounds of the grams' log-odds between toxic (1) and clean (0) documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS + 1), dtype=np.int64)  # the last one counts documents
        for batch in batches:
            for part in text_slices(batch):
                words, places, bounds = restored_words(part["text"], spelling)
                toxic = part["toxic"].to_numpy()
                total[:, -1] += np.bincount(toxic, minlength=2)
                if words:
                    buckets, starts = word_grams(words)
                    ends = np.append(starts[1:], len(buckets))
                    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                        own = np.unique(places[a:b])
                        sizes = ends[own] - starts[own]
                        at = np.repeat(starts[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                        total[toxic[i], np.unique(buckets[at])] += 1
        for kind in (0, 1):
            seen = np.flatnonzero(total[kind])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), kind)), pa.array(seen), pa.array(total[kind][seen])], ["toxic", "bucket", "n"])

    rows = labelled.select("text", "toxic").mapInArrow(count, "toxic long, bucket long, n long").groupBy("bucket").agg(
        F.sum(F.expr("if(toxic = 1, n, 0)")).alias("bad"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("good"))
    table = rows.filter(f"bad > 0 or bucket = {BUCKETS}").toArrow()  # at most one row for each bucket
    bad, good = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    bad[table["bucket"].to_numpy()], good[table["bucket"].to_numpy()] = table["bad"].to_numpy(), table["good"].to_numpy()
    odds = np.log((bad + 0.5) / (bad[-1] + 1)) - np.log((good + 0.5) / (good[-1] + 1))
    return np.where(bad > 0, odds - np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5)), 0)[:-1].astype(np.float32)


def logistic(features: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression, the constant last, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (p - labels) + 0.1 * w)
    return w


def fit(documents: DataFrame, labels: DataFrame, most: int = 24_000) -> Model:
    """Learn from `labels` (doc_id, toxic 0/1) and the texts of all `documents`.

    About `most` labelled documents are used, chosen by the hash of their id; two
    thirds give the grams' evidence and one third the logistic model. The letter
    model counts every document. Labels that are null are ignored.
    """
    spelling = letter_trigrams(documents)
    known = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic")).dropDuplicates(["doc_id"])
    share = min(1.0, most / max(1, known.count()))
    known = known.withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6).filter(F.col("draw") < share)
    rows = materialise(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "labelled")
    evidence = gram_evidence(rows.filter(F.col("draw") < share * 2 / 3), spelling)
    model = Model(spelling, evidence, np.zeros(4))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part["toxic"], *map(pa.array, document_features(part["text"], model).T)], ["toxic", "a", "b", "c"])

    sample = rows.filter(F.col("draw") >= share * 2 / 3).select("text", "toxic").mapInArrow(describe, "toxic long, a double, b double, c double").toArrow()
    model.weights = logistic(np.stack([sample[c].to_numpy() for c in "abc"], axis=1), sample["toxic"].to_numpy())
    return model


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Each text's score from 0 to 1."""
    return 1 / (1 + np.exp(-np.clip(document_features(texts, model) @ model.weights[:-1] + model.weights[-1], -30, 30)))


def toxicity(documents: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher: more likely toxic) and predicted (1 from
    `threshold` on) of every document, from its whole text alone.

    A null or empty text gets the score of a text without suspicious words.
    Repeated rows are scored each, other columns are left out, and an empty table
    gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                p = scores(part["text"], shared.value)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(p), pa.array((p >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def without_toxic(documents: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, whose score is below `threshold`."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.rename_columns([*map(str, range(batch.num_columns))]), str(text)):
                yield part.filter(pa.array(scores(part.column(text), shared.value) < threshold)).rename_columns(batch.schema.names)

    return documents.mapInArrow(keep, documents.schema)
