"""Core operators against brute-force Python on small random inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetscope.operators.dedup import latest_per_key
from fleetscope.operators.ranking import global_rank_with_ties, ordered_labels, top_k_with_ties

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
groups = st.sampled_from(["a", "b", "c"])
labels = st.sampled_from(["x", "y", "z", "w", ""])
counts = st.integers(min_value=1, max_value=4)


def brute_rank(rows):
    """rank = 1 + rows of the same group with a larger count."""
    return [(g, lab, n, 1 + sum(1 for g2, _, n2 in rows if g2 == g and n2 > n)) for g, lab, n in rows]


@SETTINGS
@given(st.lists(st.tuples(groups, labels, counts), max_size=12, unique_by=lambda r: (r[0], r[1])),
       st.integers(min_value=1, max_value=3))
def test_top_k_and_ordered_labels(spark, rows, k):
    df = spark.createDataFrame(rows, "g string, label string, n long")
    ranked = top_k_with_ties(df, ["g"], "n", k)
    got = sorted((r.g, r.label, r.n, r.rank) for r in ranked.collect())
    want = sorted(r for r in brute_rank(rows) if r[3] <= k)
    assert got == want
    lists = {r.g: list(r.labels) for r in ordered_labels(ranked, ["g"], "rank", "label", "labels").collect()}
    expect = {}
    for g, lab, _, rank in sorted(want, key=lambda r: (r[0], r[3], r[1].encode())):
        expect.setdefault(g, []).append(lab)
    assert lists == expect


@SETTINGS
@given(st.lists(st.tuples(labels, st.integers(min_value=0, max_value=5)), max_size=15, unique_by=lambda r: r[0]),
       st.integers(min_value=1, max_value=4))
def test_global_rank(spark, rows, k):
    df = spark.createDataFrame(rows, "label string, n long")
    got = sorted((r.label, r.n, r.rank) for r in global_rank_with_ties(df, "n", k).collect())
    want = sorted((lab, n, 1 + sum(1 for _, m in rows if m > n)) for lab, n in rows)
    assert got == [w for w in want if w[2] <= k]


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 5), st.sampled_from(["p", "q", None])), max_size=15))
def test_latest_per_key(spark, rows):
    # equal (key, order) pairs must carry equal rows, as flight reports do
    canon = {}
    rows = [(k, o, canon.setdefault((k, o), v)) for k, o, v in rows]
    df = spark.createDataFrame(rows, "k long, o long, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "o").collect())
    want = {}
    for k, o, v in rows:
        if k not in want or o > want[k][1]:
            want[k] = (k, o, v)
    assert got == sorted(want.values())


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["t1", "t2", "t3"]), st.integers(0, 40), st.sampled_from(["A", "B", None])),
             max_size=25, unique_by=lambda r: (r[0], r[1])),
    st.sampled_from([1, 7, 100]),
)
def test_with_next_matches_brute_force(spark, rows, width):
    from pyspark.sql import functions as F

    from fleetscope.operators.sequence import with_next

    df = spark.createDataFrame(rows, "g string, t long, v string")
    got = with_next(df, "g", ["t"], ["t", "v"], F.floor(F.col("t") / width))
    got = sorted((r.g, r.t, r.v, r.next_t, r.next_v) for r in got.collect())
    want = []
    for g in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        want += [(a[0], a[1], a[2], b[1], b[2]) for a, b in zip(seq, seq[1:])]
    assert got == sorted(want)
