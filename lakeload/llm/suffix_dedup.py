"""Find and cut passages that several documents share, with a sparse suffix array.

Suffixes are kept only where they start with a minimiser, the least word-gram
hash of some window, so equal passages keep equal suffixes. Suffixes whose first
gram occurs in several documents are sorted by their words; each is compared with
its neighbours in that order, and the match is extended to the right and left.
Where a gram has more suffixes than are compared, all the words around it may match.
In the stretches found so, each run of words is looked up among all others by its
hash, which tells whether documents share it, and which is the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.encoding import text_slices
from lakeload.llm.words import Words, grams, hash_words, mix
from lakeload.operators.frequent_keys import join_key_facts
from lakeload.workspace import materialise

GRAM = 16  # words at the start of a suffix that neighbours must share
NEIGHBOURS = 8  # a gram with more other suffixes is not compared by neighbours
NONE = np.uint64(2**64 - 1)


def sliding(values: np.ndarray, window: int, best: np.ufunc, fill: np.uint64) -> np.ndarray:
    """`best` of each run of `window` values, in time that does not depend on `window`."""
    n = len(values) - window + 1
    blocks = np.full(-(-len(values) // window) * window, fill, dtype=values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, window)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[window - 1 : window - 1 + n])


def minimisers(found: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the grams that are the least of `window` grams in a row."""
    hashes = grams(found.hashes, GRAM)
    if not len(hashes):
        return np.zeros(0, np.int64), hashes
    hashes = np.minimum(hashes, NONE - np.uint64(1))
    owner = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    hashes[owner[: len(hashes)] != owner[GRAM - 1 :]] = NONE  # a gram of two documents
    padded = np.concatenate([np.full(window - 1, NONE), hashes, np.full(window - 1, NONE)])
    least = sliding(padded, window, np.minimum, NONE)
    chosen = (sliding(least, window, np.maximum, np.uint64(0)) == hashes) & (hashes != NONE)
    places = np.flatnonzero(chosen)
    return places, hashes[places]


def contexts(found: Words, ids: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, first: int, step: int, size: int) -> np.ndarray:
    """32-bit hashes of `size` words from `at + first` on in steps; outside its document (`ids`) each word is unlike any other."""
    places = at[:, None] + first + step * np.arange(size)
    inside = (places >= low[:, None]) & (places < high[:, None])
    words = (found.hashes[np.where(inside, places, 0)] >> np.uint64(32)).astype(np.uint32)
    strange = (mix(ids.astype(np.uint64)[:, None] + mix(places.astype(np.uint64))) >> np.uint64(32)).astype(np.uint32)
    return np.where(inside, words, strange)


def shared_grams(documents: DataFrame, words: int) -> DataFrame:
    """Every place of the minimisers that other documents have too: gram, doc_id, place
    and whether the gram is `frequent`, with more places than neighbours are compared."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = hash_words(part["text"])
                places, hashes = minimisers(found, words - GRAM + 1)
                doc = np.searchsorted(found.bounds, places, side="right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), part["doc_id"].take(pa.array(doc)), pa.array(places - found.bounds[doc], pa.int64())], ["gram", "doc_id", "place"])

    picked = materialise(documents.select("doc_id", "text").mapInArrow(pick, "gram long, doc_id long, place long"), "minimisers")
    grams_of_many = picked.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("size"))
    facts = grams_of_many.filter("low < high").select("gram", "size", (F.col("size") > NEIGHBOURS + 1).alias("frequent"))
    return join_key_facts(picked, materialise(facts, "grams"), "gram")


def sparse_suffixes(documents: DataFrame, places: DataFrame, words: int) -> DataFrame:
    """The suffixes at the `places` (gram, doc_id, place) with the words after (from
    place on) and before it, as big-endian hashes that sort like the words."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("place", "gram")).alias("wanted"))  # bounded by the document's length

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = hash_words(part["text"])
                lists = part["wanted"]
                picks = lists.flatten()
                doc = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                low, high = found.bounds[doc], found.bounds[doc + 1]
                places = picks.field("place").to_numpy()
                ids = part["doc_id"].take(pa.array(doc))
                after = contexts(found, ids.to_numpy(), low + places, low, high, 0, 1, words).astype(">u4")
                before = contexts(found, ids.to_numpy(), low + places, low, high, -1, -1, words - GRAM).astype(">u4")
                yield pa.RecordBatch.from_arrays(
                    [picks.field("gram"), ids, picks.field("place"), *(pa.array([r.tobytes() for r in x], pa.binary()) for x in (after, before))],
                    ["gram", "doc_id", "place", "after", "before"])

    return documents.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(lay_out, "gram long, doc_id long, place long, after binary, before binary")


def common_start(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many leading values the rows of x and y share."""
    same = x == y
    return np.where(same.all(axis=1), x.shape[1], same.argmin(axis=1))


def compare_neighbours(suffixes: DataFrame, words: int) -> DataFrame:
    """For rows of sorted `suffixes` that match neighbours of other documents in
    `words` or more words: doc_id and the words from low to high that the matches reach."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            n = table.num_rows
            docs, places = table["doc_id"].to_numpy(), table["place"].to_numpy()
            after, before = (np.frombuffer(b"".join(table[c].to_pylist()), ">u4").reshape(n, -1) for c in ("after", "before"))
            left, right = np.zeros(n, np.int64), np.zeros(n, np.int64)
            for apart in range(1, min(NEIGHBOURS, n - 1) + 1):
                r, l = common_start(after[apart:], after[:-apart]), common_start(before[apart:], before[:-apart])
                long = (r >= GRAM) & (r + l >= words) & (docs[apart:] != docs[:-apart])
                for rows in (slice(apart, None), slice(None, n - apart)):
                    left[rows], right[rows] = np.maximum(left[rows], l * long), np.maximum(right[rows], r * long)
            yield pa.RecordBatch.from_arrays([table["doc_id"], pa.array(places - left), pa.array(places + right)], ["doc_id", "low", "high"]).filter(pa.array(right > 0))
            held = table.slice(max(0, n - NEIGHBOURS))

    return suffixes.select("doc_id", "place", "after", "before").mapInArrow(compare, "doc_id long, low long, high long")


def runs_inside(documents: DataFrame, spans: DataFrame, words: int) -> DataFrame:
    """Every run of `words` words that lies in one of the `spans` (doc_id, low, high): its hash, doc_id and place."""
    wanted = spans.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("wanted"))  # bounded by the document's length

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = hash_words(part["text"])
                lists = part["wanted"]
                picks = lists.flatten()
                doc = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                start, end = found.bounds[doc], found.bounds[doc + 1]
                low = np.clip(start + picks.field("low").to_numpy(), start, end)
                high = np.maximum(np.minimum(start + picks.field("high").to_numpy(), end) - words + 1, low)
                depth = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(depth, low, 1)
                np.add.at(depth, high, -1)
                places = np.flatnonzero(np.cumsum(depth))
                owner = np.searchsorted(found.bounds, places, side="right") - 1
                runs = grams(found.hashes, words)[places].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(runs), part["doc_id"].take(pa.array(owner)), pa.array(places - found.bounds[owner], pa.int64())], ["run", "doc_id", "place"])

    return documents.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(hashed, "run long, doc_id long, place long")


def repeated_passages(documents: DataFrame, words: int = 50) -> DataFrame:
    """Passages of `words` or more words that documents share: one row for each
    stretch of a document, with doc_id, first_word, n_words and first_doc_id, the
    smallest document that has every run of `words` words in it. In that document
    itself the two ids are equal. Stretches with different first documents may overlap.

    Words are compared with A-Z lower-cased. Texts with fewer words, null or empty
    ones among them, have no passages. Repeats within one document do not count,
    and neither do rows repeated with their doc_id. Other columns are left out; an
    empty table gives an empty result.
    """
    places = materialise(shared_grams(documents, words), "places")
    suffixes = sparse_suffixes(documents, places.filter("not frequent"), words).repartition("gram").sortWithinPartitions("gram", "after")
    around = places.filter("frequent").select("doc_id", (F.col("place") - (words - GRAM)).alias("low"), (F.col("place") + words).alias("high"))
    spans = compare_neighbours(suffixes, words).unionByName(around)
    runs = materialise(runs_inside(documents, spans, words), "runs")
    owners = runs.groupBy("run").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("size"))
    shared = join_key_facts(runs, materialise(owners.filter("first_doc_id < last").drop("last"), "owners"), "run")
    # Runs that start at one word after another become one stretch.
    own = Window.partitionBy("doc_id", "first_doc_id").orderBy("place")
    parted = shared.withColumn("stretch", F.col("place") - F.dense_rank().over(own))
    return parted.groupBy("doc_id", "first_doc_id", "stretch").agg(F.min("place").alias("first_word"), F.max("place").alias("last")).select(
        "doc_id", "first_word", (F.col("last") - F.col("first_word") + words).alias("n_words"), "first_doc_id")


def cut_repeats(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents without the passages that a smaller document has too; all
    other columns and rows, null texts among them, stay as they are."""
    text, schema = documents.columns.index("text"), documents.schema
    wanted = passages.filter("doc_id != first_doc_id").groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words")).alias("_cuts"))
    rows = documents.alias("d").join(wanted.alias("w"), F.col("d.doc_id") == F.col("w.doc_id"), "left").select("d.*", "w._cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.rename_columns([*map(str, range(len(schema))), "cuts"]), str(text)):
                texts = part.column(text).to_pylist()
                for i in np.flatnonzero(part["cuts"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                    found = hash_words(part.column(text).slice(i, 1))
                    raw, keep = texts[i].encode(), np.ones(len(found.data), dtype=bool)
                    for span in part["cuts"][i].as_py():
                        a, b = span["first_word"], min(span["first_word"] + span["n_words"], len(found.starts))
                        keep[found.starts[a] : found.starts[b] if b < len(found.starts) else len(raw)] = False
                    texts[i] = np.frombuffer(raw, np.uint8)[keep].tobytes().decode()
                columns = part.columns[:-1]
                columns[text] = pa.array(texts, columns[text].type)
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(cut, schema)
