"""Token ids of whole Arrow columns, each distinct stretch of text encoded once.

The split patterns of the supported tokenizers never join text across a space
that a non-space character follows, so a text may be cut before every such
space and its stretches encoded on their own. A batch has far fewer distinct
stretches than words, and only those go through the tokenizers library.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space in any tokenizer's patterns, as RE2 writes it; its own \s only knows ASCII.
WHITE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{180E}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SLICE_BYTES = 1 << 20
MOST_KNOWN = 1_000_000  # stretches that a worker remembers, about 150 MB


class Known:
    """Ids of the stretches that this worker has encoded lately."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.bounds = np.zeros(1, dtype=np.int64)

    def look_up(self, tokenizer, words: list[str]) -> np.ndarray:
        """The words' places in `bounds`; new ones are encoded first."""
        if len(self.places) > MOST_KNOWN:
            self.forget()
        new = list({w for w in words if w not in self.places})
        ids = [x.ids for x in tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))


@dataclass(frozen=True)
class Encoder:
    """A tokenizer and where texts may be cut for it.

    cut: the space to cut at, which belongs to the stretch after it; odd: matches
    texts that have a space at which they may not be cut; space: what stands for
    that space when a stretch is encoded on its own.
    """

    tokenizer: object
    cut: re.Pattern = re.compile(r" (?=\S)")
    odd: str = f" {WHITE}| $"
    space: str = " "
    known: Known = field(default_factory=Known, compare=False)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to `TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Encoder:
    """The tokenizer file at `path`, kept for later batches of the same worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Encoder(Tokenizer.from_file(path))


def release_memory() -> None:
    """Give freed memory back to the system: an idle worker shares its executor's with the JVM."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about `most` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)
    release_memory()


def stretches(encoder: Encoder, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All stretches of the texts in order, without the space before them, and
    how many each text has. Null is an empty text, which has one empty stretch."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not pc.any(pc.match_substring_regex(texts, encoder.odd)).as_py():
        parts = pc.split_pattern(texts, " ")
        return parts.flatten(), pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    lists = [encoder.cut.split(x) for x in texts.to_pylist()]
    return pa.array([x for xs in lists for x in xs], pa.large_string()), np.array([len(xs) for xs in lists])


def distinct_stretches(encoder: Encoder, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct stretches, each with the space before it; for every stretch of
    the texts its place among them; and the bounds of the texts' stretches.

    A text's first stretch has no space before it and gets an entry of its own.
    """
    flat, counts = stretches(encoder, texts)
    bounds = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    coded = flat.dictionary_encode()
    places = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    words = [encoder.space + x for x in coded.dictionary.to_pylist()]
    first = flat.take(pa.array(bounds[:-1])).to_pylist()
    places[bounds[:-1]] = len(words) + np.arange(len(first))
    return words + first, places, bounds


def count_tokens(encoder: Encoder, texts: pa.Array) -> np.ndarray:
    """Tokens of each text; the ids of the texts are not laid out."""
    if not len(texts):
        return np.zeros(0, dtype=np.int64)
    words, places, bounds = distinct_stretches(encoder, texts)
    known = encoder.known.look_up(encoder.tokenizer, words)
    return np.add.reduceat(np.diff(encoder.known.bounds)[known][places], bounds[:-1])


def encode(encoder: Encoder, texts: pa.Array, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by `end_id` if there is one, and the texts' bounds in them."""
    if not len(texts):
        return np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)
    words, places, bounds = distinct_stretches(encoder, texts)
    places = encoder.known.look_up(encoder.tokenizer, words)[places]
    begins = encoder.known.bounds[places]
    taken = encoder.known.bounds[places + 1] - begins
    laid = np.concatenate([[0], np.cumsum(taken)])
    out = encoder.known.ids[np.repeat(begins - laid[:-1], taken) + np.arange(laid[-1])]
    ends = laid[bounds]
    return (out, ends) if end_id is None else (np.insert(out, ends[1:], end_id), ends + np.arange(len(ends)))
