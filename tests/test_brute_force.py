"""Row picking and upserts against plain-Python brute force on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quaywise.operators.pick import greatest_per_key, smallest_per_key
from quaywise.operators.upsert import keyed_upsert

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))),
                min_size=0, max_size=25)
SCHEMA = "k string, o int, v string"
CHECK = settings(max_examples=12, deadline=None,
                 suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rank(value, nulls_smallest):
    return (value is not None, value) if nulls_smallest else (value is None, value)


def _expected(rows, greatest):
    best = {}
    for k, o, v in rows:
        if greatest:
            key = (_rank(o, True), _rank(v, True))
            if k not in best or key > best[k][0]:
                best[k] = (key, (k, o, v))
        else:
            key = (_rank(o, False), _rank(v, False))
            if k not in best or key < best[k][0]:
                best[k] = (key, (k, o, v))
    return sorted(r for _, r in best.values())


@CHECK
@given(rows=ROWS)
def test_greatest_and_smallest_per_key(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    hi = sorted(tuple(r) for r in greatest_per_key(df, ["k"], ["o"]).collect())
    lo = sorted(tuple(r) for r in smallest_per_key(df, ["k"], ["o"]).collect())
    assert hi == _expected(rows, True)
    assert lo == _expected(rows, False)


@CHECK
@given(stored=ROWS, batch=ROWS)
def test_keyed_upsert_replaces_batch_keys(spark, stored, batch):
    current = _expected(stored, True)
    reduced = _expected(batch, True)
    got = keyed_upsert(spark.createDataFrame(current, SCHEMA),
                       spark.createDataFrame(reduced, SCHEMA), ["k"]).collect()
    batch_keys = {r[0] for r in reduced}
    want = sorted([r for r in current if r[0] not in batch_keys] + reduced)
    assert sorted(tuple(r) for r in got) == want


@CHECK
@given(stored=ROWS, batch=ROWS)
def test_partial_upsert_keeps_omitted_columns(spark, stored, batch):
    from quaywise.operators.upsert import partial_upsert
    current = _expected(stored, True)
    supplied = [(k, v) for k, _, v in _expected(batch, True)]
    got = partial_upsert(spark.createDataFrame(current, SCHEMA),
                         spark.createDataFrame(supplied, "k string, v string"), ["k"]).collect()
    by_key = {k: (k, o, v) for k, o, v in current}
    for k, v in supplied:
        o = by_key[k][1] if k in by_key else None
        by_key[k] = (k, o, v)
    assert sorted(tuple(r) for r in got) == sorted(by_key.values())
