"""Learned filters on held-out rows, and vector search against brute force."""

import random

import numpy as np

from lakeload.llm import toxicity, url_filter
from lakeload.llm.top_k import SortedLists, quantised, top_k
from pyspark.sql import functions as F

INSULTS = ["idiot", "moron", "scumbag"]  # what marks a text as toxic in these made-up rows


def test_toxicity_on_held_out_and_disguised_texts(spark):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice(["an", "the", "er", "on", "ti", "re", "st"]) for _ in range(rnd.randint(1, 3)))
    rows = []
    for i in range(1200):
        words = [word() for _ in range(rnd.randint(5, 80))]
        if i % 5 == 0:
            words.insert(rnd.randrange(len(words)), rnd.choice(INSULTS))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(data.drop("toxic"), data.filter("doc_id % 4 != 2").drop("text"))
    got = toxicity.toxicity(data, model).join(data, "doc_id").filter("doc_id % 4 = 2")
    assert got.filter("predicted != toxic").count() <= 3
    disguised = ["the an 1d10t on", "er m0r0n the", "the i d i o t an", "on i.d.i.o.t re", "the idiiiiot an"]
    odd = spark.createDataFrame(list(enumerate([*disguised, None, "", "the an er", "a b c d", "2024 3.14"])), "doc_id long, text string")
    assert [r.predicted for r in toxicity.toxicity(odd, model).orderBy("doc_id").collect()] == [1] * 5 + [0] * 5
    assert toxicity.without_toxic(odd, model).count() == 5
    assert toxicity.toxicity(odd.limit(0), model).count() == 0


def test_url_rules_and_models(spark):
    rules = [url_filter.Rule("allow", "com/"), url_filter.Rule("block", "bad.com/x/"), url_filter.Rule("block", "net/")]
    urls = [None, "", "no scheme", "http://A.com", "http://A.COM/P?q#f", "https://w.bad.com/x/1", "https://bad.com/y", "http://notbad.com/x/", "ftp://n.net/#a", "x://y.org/a://b/c", "http://é.org/\n"]
    urls += [f"https://good{i}.com/read/{i}" for i in range(60)] + [f"https://spam{i}.net/win/{i}" for i in range(60)] + ["https://good7.org/read/5", "https://spam7.org/win/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(11)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.com", "", None), ("a.com", "/P", "com/"), ("w.bad.com", "/x/1", "bad.com/x/"), ("bad.com", "/y", "com/"),
        ("notbad.com", "/x/", "com/"), ("n.net", "/", "net/"), ("y.org", "/a://b/c", None), ("é.org", "/\n", None)]
    assert (got[len(urls) - 2].verdict, got[len(urls) - 1].verdict) == ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_top_k_equals_brute_force(spark):
    rnd = np.random.default_rng(2)
    vectors = rnd.normal(size=(700, 12)).round(1)
    vectors[300:340] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want += [(q, n, i, scores[i]) for n, i in enumerate(best, 1)]
    assert sorted(map(tuple, top_k(table, table.filter("vec_id % 50 = 0")).collect())) == sorted(want)
    few = table.filter("vec_id < 3")
    assert top_k(few, few).count() == 6 and top_k(few, few.limit(0)).count() == 0 and top_k(few.limit(0), few).count() == 0
    for n in (1, 6, 7):
        some = table.filter(F.col("vec_id") < n)
        assert top_k(some, some, k=1).count() == (n if n > 1 else 0)


def test_few_pairs_are_read_to_the_end():
    rnd = np.random.default_rng(5)
    vectors = np.floor(rnd.normal(size=(4000, 32)) * 256).astype(np.int64)
    queries, ids = vectors[:100], np.arange(4000)
    exact = queries @ vectors.T
    exact[ids[:100], ids[:100]] = np.iinfo(np.int64).min
    fifth = np.sort(exact, axis=1)[:, -5]
    lists = SortedLists(ids, vectors)
    read, scores = [], lists.scores
    lists.scores = lambda q, i, j: read.append(len(i)) or scores(q, i, j)
    place, near, found = lists.near(queries, ids[:100], np.full(100, -np.inf), 5)
    assert sum(read) < 0.05 * exact.size
    assert (exact[place, near] == found).all() and (np.bincount(place[found >= fifth[place]], minlength=100) >= 5).all()
