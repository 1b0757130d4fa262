"""Property tests: the batched delta equals loading dates one after another."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeload.operators.delta import first_seen, new_rows

SCHEMA = "k string, v string, ord int"
values = st.one_of(st.none(), st.sampled_from(["a", "b", "null", "A", ""]))
rows = st.lists(st.tuples(values, values, st.integers(0, 3)), max_size=25)
history = st.lists(st.tuples(values, values), max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(incoming=rows, existing=history, sentinel=st.sampled_from([None, "null"]),
       keys=st.sampled_from([["k"], ["k", "v"]]))
def test_batched_equals_sequential(spark, incoming, existing, sentinel, keys):
    inc = spark.createDataFrame(incoming, SCHEMA)
    hist = spark.createDataFrame(existing, "k string, v string")
    batched = sorted((tuple(r) for r in first_seen(inc, hist, keys, "ord", sentinel).collect()), key=repr)

    loaded = hist
    sequential = []
    for o in sorted({r[2] for r in incoming}):
        day = inc.filter(inc.ord == o)
        new = new_rows(day, loaded, keys, sentinel)
        got = [tuple(r) for r in new.collect()]
        sequential.extend(got)
        if got:
            loaded = loaded.unionByName(spark.createDataFrame([g[:2] for g in got], "k string, v string"))
    assert batched == sorted(sequential, key=repr)

    # Loading the same batch again inserts nothing.
    again = first_seen(inc, loaded, keys, "ord", sentinel)
    assert again.count() == 0
