"""Token operators against the tokenizer libraries on whole texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from lakeload.llm.encoding import encode, load_encoder, tokenizer_path
from lakeload.llm.packing import pack_documents, pack_histogram, piece_slots
from lakeload.llm.sentencepiece_codec import encode_documents
from lakeload.llm.token_counts import token_counts
from lakeload.llm.token_files import BLOCK, pack_ids, read_token_files, unpack_ids, write_token_files
from lakeload.workspace import shared_folder

# Odd texts made up for these tests.
TEXTS = [None, "", " ", "a", " a", "a ", "a  b", "a \n b", "\n\n x", "x <|endoftext|> y", "<|endoftext|><|startoftext|>", "it's  they'll 12345 3a",
         "\x1c a \x1c\x1f b", "e\u0301 \u0301x ǅ İ ΑΣ ß", "日本 語   テスト", "🙂 🙂🙂  🙂", "a\u00a0b \u2003 c", "\u2581a", "a \u2581b", "a\u2581 b", "word " * 5000, "one two three"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(97 * i % 101, t, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)


@pytest.fixture(scope="module")
def by_library(docs):
    from tokenizers import Tokenizer

    def ids(name, end):
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + end for r in docs.collect()}

    return ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_token_counts(docs, by_library):
    want = by_library("byte_bpe_50k.json", [])
    size = {r.doc_id: len((r.text or "").encode()) for r in docs.collect()}
    got = token_counts(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    assert sorted(map(tuple, got)) == sorted((d, size[d], len(i), len(i) > 512) for d, i in want.items())


def test_packed_pieces_hold_every_id_once(docs, by_library):
    want = by_library("word_bpe_49k.json", [2])
    sequences, documents = {}, {}
    for r in pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2, capacity=64).collect():
        piece = want[r.doc_id][r.start : r.start + r.length]
        assert (r.ids_crc32, bytes(r.ids), r.doc_tokens) == (crc(piece), np.array(piece, "<u4").tobytes(), len(want[r.doc_id]))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.start, r.length))
    for pieces in [*sequences.values(), *documents.values()]:
        ends = [0, *(start + length for start, length in sorted(pieces))]
        assert [start for start, _ in sorted(pieces)] == ends[:-1]
    assert max(sum(n for _, n in p) for p in sequences.values()) <= 64
    assert {d: sum(n for _, n in p) for d, p in documents.items()} == {d: len(i) for d, i in want.items()}


def test_histogram_packing_is_bounded_and_tight():
    drawn = np.minimum(np.random.default_rng(4).lognormal(4.5, 1.2, 50_000).astype(int) + 1, 512)  # like lengths of documents
    histogram = dict(zip(*(x.tolist() for x in np.unique(drawn, return_counts=True)), strict=True))
    patterns = pack_histogram(histogram, 512)
    placed = {}
    for length, low, high, _, _ in piece_slots(patterns):
        placed[length] = placed.get(length, 0) + high - low + 1
    assert placed == histogram and max(sum(p) for p, _ in patterns) <= 512 and len(patterns) <= 1024
    assert sum(n * c for n, c in histogram.items()) > 0.98 * 512 * sum(c for _, c in patterns)


@pytest.mark.parametrize("histogram", [{10: 1000}, {n: 50 for n in range(300, 320)}, {n: 1 for n in range(1, 4097)}, {4096: 3, 1: 1}, {2048: 5, 2049: 2}])
def test_short_pieces_share_sequences(histogram):
    patterns = pack_histogram(histogram, 4096)
    assert max(sum(p) for p, _ in patterns) <= 4096
    placed = {}
    for pattern, count in patterns:
        for length in pattern:
            placed[length] = placed.get(length, 0) + count
    assert placed == histogram
    filled = sum(n * c for n, c in histogram.items())
    assert sum(c for _, c in patterns) <= filled / (0.95 * 4096) + 3


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_odd_texts_alone_equal_the_library(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    spaces = "\t\n\x0b\x0c\r\x1c\x1f\x85\u00a0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\u200b\ufeff"
    texts = [t for t in TEXTS if t] + [f"a{x} {y}b c" for x in ["", "\u00a0"] for y in spaces] + [f"a {x}" for x in spaces]
    for text in texts:  # with a neighbour that has single spaces only
        ids, bounds = encode(load_encoder(tokenizer_path(name)), pa.array([text, "one two"]), None)
        assert ids[:bounds[1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("ids", [[], [5], [0] * 5000, [2**32 - 1] * 4096, [*range(2 * BLOCK), 2**32 - 1, 0]])
def test_blocks_round_trip(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert np.array_equal(unpack_ids(*pack_ids(ids), len(ids)), ids)


def test_token_files_round_trip(spark, docs, by_library, tmp_path_factory):
    want, at, expected = by_library("byte_bpe_50k.json", [0]), 0, {}
    for d in sorted(want):
        expected[d] = (at, len(want[d]), crc(want[d]), want[d])
        at += len(want[d])
    path = f"{shared_folder(spark)}/{tmp_path_factory.mktemp('tokens').name}-{np.random.randint(1 << 60)}"
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32, r.ids) for r in read_token_files(spark, path).collect()} == expected


def test_sentencepiece_parity_and_decoding(docs):
    from sentencepiece import SentencePieceProcessor

    reference = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encode_documents(docs, tokenizer_path("piece_bpe_32k.model"), threads=2).collect():
        assert r.ids == reference.encode(texts[r.doc_id]) and r.ids_crc32 == crc(r.ids)
        assert r.restored == ("\u2581" not in texts[r.doc_id]) and r.parity


def test_a_missing_merge_shows_in_ids_and_parity(monkeypatch):
    import pyarrow as pa

    from lakeload.llm import sentencepiece_codec as codec
    from lakeload.llm.encoding import encode

    path, texts = tokenizer_path("piece_bpe_32k.model"), pa.array(["a house", "two  words", "a house and words", None])

    def ids_and_parity():
        for cached in (codec.load_codec, codec.verified_encoder):
            cached.cache_clear()
        encoder = codec.verified_encoder(path)
        ids, bounds = encode(encoder, texts, None)
        return [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])], codec.parity(encoder, texts).tolist()

    whole, same = ids_and_parity()
    assert all(same)
    merges = codec.merges
    monkeypatch.setattr(codec, "merges", lambda pieces: [m for m in merges(pieces) if "".join(m) != "\u2581house"])
    broken, same = ids_and_parity()
    assert same == [False, True, False, True] == [a == b for a, b in zip(whole, broken)]
    monkeypatch.undo()
    assert ids_and_parity() == (whole, [True] * 4)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert token_counts(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert pack_documents(none, tokenizer_path("word_bpe_49k.json"), end_id=2).count() == 0
    assert encode_documents(none, tokenizer_path("piece_bpe_32k.model")).count() == 0
