"""Encode and decode with SentencePiece models through the tokenizers library.

The model's protobuf is parsed here, and its normaliser, space marker, scores and
byte fallback are rebuilt as a tokenizer: unigram models from the pieces' scores,
BPE models from merges in the order of those scores. Every answer is verified
against the SentencePiece library, and documents with another one are marked.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeload.llm.encoding import Encoder, Known, distinct_stretches, encode, text_slices
from lakeload.llm.words import text_bytes

MARK = "▁"  # stands for a space in pieces
# Values of the model format: piece types, model types and field numbers.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
PIECES, TRAINER, NORMALIZER = 1, 2, 3
MODEL_TYPE, BYTE_FALLBACK = 3, 35
CHARSMAP, DUMMY_PREFIX, REMOVE_EXTRA_SPACES = 2, 3, 4


def fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """The (number, value) fields of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        elif kind == 2:
            size = varint()
            yield number, message[at : at + size]
            at += size
        else:
            size = {5: 4, 1: 8}[kind]
            yield number, struct.unpack("<f" if kind == 5 else "<d", message[at : at + size])[0]
            at += size


@dataclass(frozen=True)
class Codec:
    """encoder: the rebuilt tokenizer; pool, starts and sizes: each id's text as bytes."""

    encoder: Encoder
    pool: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    dummy_prefix: bool


def merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a normal one, the best scores first."""
    ranks = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind == NORMAL}
    found = [(-pieces[i][1], ranks[p[:cut]], ranks[p[cut:]], p[:cut], p[cut:]) for p, i in ranks.items() for cut in range(1, len(p)) if p[:cut] in ranks and p[cut:] in ranks]
    return [(left, right) for *_, left, right in sorted(found)]


@lru_cache(maxsize=2)
def load_codec(path: str, threads: int = 1) -> Codec:
    """Rebuild the model at `path`; `threads` encode each batch."""
    os.environ |= {"TOKENIZERS_PARALLELISM": "true" if threads > 1 else "false", "RAYON_NUM_THREADS": str(threads)}
    from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

    with open(path, "rb") as file:
        model = list(fields(file.read()))
    parts = [dict(fields(value)) for number, value in model if number == PIECES]
    pieces = [(p[1].decode(), p.get(2, 0.0), p.get(3, NORMAL)) for p in parts]
    trainer, normalizer = ({k: v for number, value in model if number == part for k, v in fields(value)} for part in (TRAINER, NORMALIZER))
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
    fallback = bool(trainer.get(BYTE_FALLBACK, 0))
    if trainer.get(MODEL_TYPE, UNIGRAM) == BPE:
        tokenizer = Tokenizer(models.BPE({p: i for i, (p, _, _) in enumerate(pieces)}, merges(pieces), unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback))
    else:
        tokenizer = Tokenizer(models.Unigram([(p, score) for p, score, _ in pieces], unk_id=unknown, byte_fallback=fallback))
    dummy, trim = bool(normalizer.get(DUMMY_PREFIX, 1)), bool(normalizer.get(REMOVE_EXTRA_SPACES, 1))
    steps = [normalizers.Precompiled(normalizer[CHARSMAP])] if normalizer.get(CHARSMAP) else []
    steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Replace(Regex("^ | $"), "")] * trim
    steps += [normalizers.Prepend(MARK)] * dummy + [normalizers.Replace(" ", MARK)]
    tokenizer.normalizer = normalizers.Sequence(steps)
    apart = not any(re.search(f"[^{MARK}]{MARK}", p) for p, _, kind in pieces if kind in (NORMAL, USER_DEFINED))
    if apart:  # no piece reaches across the start of a word
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+"), "isolated")
    own = [AddedToken(p, normalized=True) for p, _, kind in pieces if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    # A stretch encoded alone gets the dummy prefix, which is the space before it.
    cut = re.compile(f"(?<=[^ {MARK}]) (?=[ {MARK}]*[^ {MARK}])") if apart and dummy and not trim and not own and not normalizer.get(CHARSMAP) else re.compile("(?!)")
    encoder = Encoder(tokenizer, cut, f"^ |  | $|{MARK}" if cut.pattern != "(?!)" else "^", "")
    shown = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else b" \xe2\x81\x87 " if kind == UNKNOWN else p.replace(MARK, " ").encode() for p, _, kind in pieces]
    sizes = np.array([len(x) for x in shown])
    return Codec(encoder, np.frombuffer(b"".join(shown), np.uint8), np.cumsum(sizes) - sizes, sizes, dummy)


def decode(codec: Codec, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The UTF-8 text of each run of ids; ids of raw bytes may leave it invalid."""
    taken = codec.sizes[ids]
    laid = np.concatenate([[0], np.cumsum(taken)])
    flat = codec.pool[np.repeat(codec.starts[ids] - laid[:-1], taken) + np.arange(laid[-1])].tobytes()
    texts = [flat[a:b] for a, b in zip(laid[bounds[:-1]].tolist(), laid[bounds[1:]].tolist(), strict=True)]
    return [t.removeprefix(b" ") for t in texts] if codec.dummy_prefix else texts


class Checked(Known):
    """Also knows which of its stretches the SentencePiece library encodes otherwise."""

    def forget(self) -> None:
        super().forget()
        self.differing: set[str] = set()


@dataclass(frozen=True)
class Verified:
    """The rebuilt tokenizer; where the SentencePiece library's ids differ, `known` notes the text."""

    tokenizer: object
    reference: object
    threads: int
    known: Checked

    def encode_batch_fast(self, texts: list[str], add_special_tokens: bool = False) -> list:
        wanted = self.reference.encode(texts, num_threads=self.threads)
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=add_special_tokens)
        self.known.differing.update(t for t, f, w in zip(texts, found, wanted, strict=True) if f.ids != w)
        return found


@lru_cache(maxsize=2)
def verified_encoder(path: str, threads: int = 1) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    encoder = load_codec(path, threads).encoder
    known = Checked()
    return replace(encoder, tokenizer=Verified(encoder.tokenizer, SentencePieceProcessor(model_file=path), threads, known), known=known)


def parity(encoder: Encoder, texts: pa.Array) -> np.ndarray:
    """Whether both libraries agree on each of the texts, which `encoder` has just encoded."""
    differing = encoder.known.differing
    if not differing or not len(texts):
        return np.ones(len(texts), bool)
    words, places, bounds = distinct_stretches(encoder, texts)
    wrong = np.array([w in differing for w in words])[places]
    return np.add.reduceat(wrong.astype(np.int64), bounds[:-1]) == 0


def encode_documents(documents: DataFrame, model: str, threads: int | None = None, keep_ids: bool = True) -> DataFrame:
    """Encode every text with the SentencePiece model file `model` and decode it again.

    Returns doc_id, n_ids, ids_crc32 (of the ids as little-endian uint32), restored
    (whether the decoded text is the text), parity (whether the SentencePiece library
    gives the same ids) and [ids]. `threads` encode each batch, by default as many as
    a task has CPUs.

    A null or empty text has no ids. Repeated rows are encoded each, other columns
    are left out, and an empty table gives an empty result. A text that has the
    space marker itself, or that the model's normaliser changes, isn't restored.
    """

    threads = threads or int(documents.sparkSession.conf.get("spark.task.cpus", "1"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, encoder = load_codec(model, threads), verified_encoder(model, threads)
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = encode(encoder, part["text"], None)
                data, offsets = text_bytes(part["text"])
                raw = data.tobytes()
                same = [t == raw[a:b] for t, a, b in zip(decode(codec, ids, bounds), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                little = ids.astype("<u4", copy=False)
                crc = [zlib.crc32(memoryview(little[a:b]).cast("B")) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                columns = [part["doc_id"], pa.array(np.diff(bounds)), pa.array(crc, pa.int64()), pa.array(same), pa.array(parity(encoder, part["text"]))]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_ids", "ids_crc32", "restored", "parity", *["ids"] * keep_ids])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_ids long, ids_crc32 long, restored boolean, parity boolean" + ", ids array<int>" * keep_ids)
