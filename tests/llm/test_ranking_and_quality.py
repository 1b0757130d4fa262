"""Lexical search, whitening and line rules against plain versions of each, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeload.llm import lexical_search, line_quality, whitening

ODD_TEXTS = [None, "", " ", "...", "a", "A a Á a b", "x" * 3000, "no\x00nul-byte", "ends\n", "été Été", "日本語 text"]


def brute_search(documents, items, k):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(split(t))) for i, t in documents]
    n_documents, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            burden = 10 + 90 * sum(c.values()) * n_documents // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * burden)) for t in set(split(text)) if c[t])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("cells", [lexical_search.CELLS, 64])
def test_search_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(150)] + ["Él", "ñ"]
    text = lambda n: " ".join(vocabulary[min(int(rnd.expovariate(0.05)), 151)] for _ in range(n))
    documents = [(i, text(rnd.choice([1, 5, 40, 300]))) for i in range(400)]
    documents += [(1000 + i, documents[i % 3][1]) for i in range(30)] + [(2000 + i, t) for i, t in enumerate(ODD_TEXTS)]  # copies tie
    items = [(i, text(rnd.choice([1, 3, 12, 90]))) for i in range(25)] + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(*r, "own") for r in documents], "doc_id long, text string, term string").repartition(5)
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, doc_id int")
    got = sorted(map(tuple, lexical_search.search(docs, asked, 10).collect()))
    assert got == sorted(brute_search(documents, items, 10))
    assert lexical_search.search(docs.limit(0), asked).count() == 0
    assert lexical_search.search(docs, asked.limit(0)).count() == 0


def test_items_are_searched_in_several_passes(spark, monkeypatch):
    documents = [(i, f"alpha w{i % 7} w{i % 5}") for i in range(60)]
    items = [(i, f"w{i} alpha") for i in range(7)]
    monkeypatch.setattr(lexical_search, "TERMS_TOGETHER", 4)
    got = lexical_search.search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 3)
    assert sorted(map(tuple, got.collect())) == sorted(brute_search(documents, items, 3))


def test_whitening_equals_a_dense_decomposition(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(600, 20)) @ rng.normal(size=(20, 20)) * 16).astype(int) + 1000
    x[:, 7] = 5  # a component without variance
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)] + [(1000 + i, x[0].tolist(), 1.0) for i in range(200)] + [(5000, None, 1.0), (5001, [1, 2], 1.0), (5002, [], 1.0)]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>, component double").repartition(40)
    got = whitening.whiten(data, 16).toPandas()
    assert len(got) == 800 * 16
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 600)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    table = got[got.vec_id < 1000].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = centred @ vectors / np.sqrt(values)
    assert np.abs(np.abs(table) - np.abs(want)).max() < 1e-9
    assert np.abs(np.cov(table.T, bias=True) - np.eye(16)).max() < 1e-9 and got.identity_error.max() < 1e-9
    assert np.allclose(got.groupby("component").explained.first(), values / centred.var(axis=0).sum(), rtol=1e-9)
    exact = {i: int(((600 * v - x.sum(axis=0)) ** 2).sum()) for i, v in enumerate(x)}
    assert all(exact[r.vec_id] == r.deviation for r in got[got.vec_id < 1000].itertuples())
    assert (got.n == 600).all()


def test_whitening_of_few_or_equal_vectors(spark):
    data = spark.createDataFrame([(i, [7, 9]) for i in range(5)] + [(9, None)], "vec_id long, vector array<long>")
    assert whitening.whiten(data).count() == 0
    assert whitening.whiten(data.limit(0)).count() == 0
    two = data.union(spark.createDataFrame([(6, [8, 9])], data.schema))
    assert {(r.component, round(abs(r.whitened), 9)) for r in whitening.whiten(two).collect()} == {(1, 1.0)}


def brute_counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    rnd = random.Random(8)
    pick = lambda: rnd.choice(["a", "b", "c", "#x", "ü|", "\U0001f600", "end."]) + rnd.choice([" ", " ", "\n", "\t", "\r\n", "  "])
    texts = ODD_TEXTS + ["".join(pick() for _ in range(rnd.choice([1, 2, 3, 4, 30, 400]))) for _ in range(200)] + ["\n".join("one two three four." for _ in range(30_000))]
    data = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    got = line_quality.clean_lines(data).orderBy("doc_id").collect()
    assert [tuple(r[1:6]) for r in got] == [brute_counts(t) for t in texts]
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert line_quality.clean_lines(data).filter("kept or n_repeat_words > 60000").count() == sum(r.kept or r.n_repeat_words > 60000 for r in got)
    assert line_quality.clean_lines(data.limit(0)).count() == 0


def test_poor_lines_go_and_documents_of_them_too(spark):
    rnd = random.Random(1)
    sentence = lambda: " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(12)).capitalize() + "."
    good = [sentence() for _ in range(6)]
    poor = ["Home | News | Sport | About us.", "All rights reserved.", "### *** $$$ && buy.", "a line without an end", good[0]]
    menus = [" | ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(7)]
    rows = [(1, "\n".join(good)), (2, "\n".join(good + poor)), (3, "\n".join(good[:2] + menus)), (4, " ".join(good))]
    got = {r.doc_id: r for r in line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[2].cleaned == got[1].cleaned == "\n".join(good)
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, True, False, True]


def test_line_rules_run_without_python_workers(spark, lake):
    from lakeload.llm import jobs

    plan = jobs.line_cleaning(spark, lake)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
