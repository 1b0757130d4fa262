"""Document operators against brute force on small rows made up for these tests."""

import hashlib
import random
import re

import pytest

from lakeload.llm.exact_dedup import exact_duplicates, sha256
from lakeload.llm.ngram_join import Similarity, similar_documents
from lakeload.llm.suffix_dedup import cut_repeats, repeated_passages
from pyspark.sql import functions as F

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words_of(text):
    return [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


@pytest.fixture(scope="module")
def rows():
    """Near copies with every share of changed words, exact copies, shared passages and odd texts."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7)))
    base = [[word() for _ in range(n)] for n in (3, 5, 40, 200, 900)]
    texts = [None, "", " \n", "one", "One", "one two", "same " * 300, "same " * 400, "é\u00a0x ü"]
    for b in base:
        texts += [" ".join(b), " ".join(b) + "\n", "\t".join(b).upper()]
        for share in (0.005, 0.01, 0.02, 0.03, 0.05, 0.1):
            texts += [" ".join(word() if rnd.random() < share else w for w in b) for _ in range(4)]
    passage = [word() for _ in range(55)]
    texts += [" ".join([*(word() for _ in range(rnd.randint(0, 60))), *passage, *(word() for _ in range(60))]) for _ in range(5)]
    texts += [" ".join(word() for _ in range(120)) for _ in range(5)]
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(d, t, "x", None) for d, t in rows], "doc_id long, text string, signature string, digest string").repartition(3)


def components(rows, like):
    sets = {}
    for doc, text in rows:
        w = words_of(text)
        n = min(like.words, len(w))
        sets[doc] = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
    label = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {d: (len(s), label[d]) for d, s in sets.items()}


@pytest.mark.parametrize("like", [Similarity(), Similarity(4, 85)])
def test_similar_documents_equal_all_pairs(docs, rows, like):
    assert {r[0]: tuple(r[1:]) for r in similar_documents(docs, like).collect()} == components(rows, like)


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(sha256(text), 1, 1)])
def test_exact_duplicates_even_if_digests_collide(docs, rows, digest):
    groups = {}
    for doc, text in rows:
        groups.setdefault(SPACE.sub(" ", text or ""), []).append(doc)
    want = {d: (min(g), len(g), d == min(g)) for g in groups.values() for d in g}
    got = exact_duplicates(docs, digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want and len(got) == len(rows)
    if digest is sha256:
        full = {d: hashlib.sha256(t.encode()).hexdigest() for t, g in groups.items() for d in g}
        assert {r.doc_id: r.digest for r in got} == full


def test_repeated_passages_cover_all_shared_runs(docs, rows):
    owners = {}
    texts = {d: words_of(t) for d, t in rows}
    for d, w in texts.items():
        for i in range(len(w) - 49):
            owners.setdefault(tuple(w[i : i + 50]), set()).add(d)
    shared = {d for o in owners.values() if len(o) > 1 for d in o}
    found = repeated_passages(docs)
    spans = found.collect()
    assert {s.doc_id for s in spans} == shared
    for s in spans:  # every span has a run that another document has too
        runs = [tuple(texts[s.doc_id][i : i + 50]) for i in range(s.first_word, s.first_word + s.n_words - 49)]
        assert runs and any(len(owners[r]) > 1 for r in runs)
    cut = {r.doc_id: r.text for r in cut_repeats(docs, found).collect()}
    assert len(cut) == len(rows)
    for d, t in rows:
        if d not in shared or all(s.first_doc_id == d for s in spans if s.doc_id == d):
            assert cut[d] == t
    left = [w for t in cut.values() for w in words_of(t)]
    assert set(left) == {w for ws in texts.values() for w in ws} and len(left) < sum(map(len, texts.values()))


def made_up(*sizes):
    """Lists of words that occur nowhere else."""
    rnd = random.Random(12)
    return [[f"w{rnd.getrandbits(40):x}" for _ in range(n)] for n in sizes]


def check_passages(spark, texts):
    """Passages and cuts of made-up documents, numbered from 1, against every run of 50 words."""
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts, 1)], "doc_id long, text string").repartition(3)
    owners = {}
    for d, w in enumerate(texts, 1):
        for i in range(len(w) - 49):
            owners.setdefault(tuple(w[i : i + 50]), set()).add(d)
    want = {(d, i, min(o)) for d, w in enumerate(texts, 1) for i in range(len(w) - 49) if len(o := owners[tuple(w[i : i + 50])]) > 1}
    found = repeated_passages(docs)
    assert {(s.doc_id, i, s.first_doc_id) for s in found.collect() for i in range(s.first_word, s.first_word + s.n_words - 49)} == want
    cut = {r.doc_id: words_of(r.text) for r in cut_repeats(docs, found).collect()}
    gone = {(d, i + k) for d, i, first in want if first != d for k in range(50)}
    assert cut == {d: [x for i, x in enumerate(w) if (d, i) not in gone] for d, w in enumerate(texts, 1)}


def test_passages_are_kept_by_a_document_that_has_them(spark):
    p, q, a, b, line, *ends = made_up(60, 45, 60, 60, 20, *[30] * 7)
    check_passages(spark, [p + ends[0], p + q + ends[1], p + q + ends[2], a + line + ends[3], a + line + ends[4], b + line + ends[5], b + line + ends[6]])


def test_passages_are_found_around_a_line_of_many_documents(spark):
    line, *rest = made_up(40, *[12] * 450)
    starts = [*rest[:30], *rest[:30], *rest[30:210]]  # thirty pairs share the words before the line
    check_passages(spark, [start + line + end for start, end in zip(starts, rest[210:], strict=True)])


def test_passages_are_found_at_every_place_in_a_document(spark):
    p, line, *rest = made_up(60, 40, *[30] * 6)
    same = ["same"] * 300
    check_passages(spark, [rest[0] + p + rest[1], p + rest[2] + p, same + rest[3], rest[4] + same, line + rest[5] + rest[0] + line + rest[1], rest[2] + rest[0] + line + rest[1]])


def test_empty_tables(docs):
    none = docs.limit(0)
    assert similar_documents(none).count() == exact_duplicates(none).count() == repeated_passages(none).count() == 0
