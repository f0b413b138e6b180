"""Property tests: latest-wins equals a brute-force choice for any rows, and is idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cityflow.operators.latest import latest_by

BASE = dt.datetime(2026, 3, 1)

row = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["x", "y", None]),
    st.one_of(st.none(), st.integers(0, 3).map(lambda h: BASE + dt.timedelta(hours=h))),
    st.one_of(st.none(), st.integers(-2, 2)),
    st.one_of(st.none(), st.sampled_from(["p", "q"])),
)


def _brute(rows):
    def order(r):
        version, tie_a, tie_b = r[2], r[3], r[4]
        return (
            version is None,
            -(version - BASE).total_seconds() if version is not None else 0,
            tie_a is None,
            tie_a if tie_a is not None else 0,
            tie_b is None,
            tie_b or "",
        )

    best = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in best or order(r) < order(best[key]):
            best[key] = r
    return sorted(best.values(), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=30))
def test_latest_by_matches_brute_force(spark, rows):
    schema = "k1 string, k2 string, v timestamp, t1 int, t2 string"
    df = spark.createDataFrame(rows, schema)
    got = latest_by(df, ["k1", "k2"], version="v", ties=["t1", "t2"])
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute(rows)
    again = latest_by(got.unionByName(df), ["k1", "k2"], version="v", ties=["t1", "t2"])
    assert sorted((tuple(r) for r in again.collect()), key=repr) == _brute(rows)


def test_percent_rounds_halves_away_from_zero(spark):
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    from pyspark.sql import functions as F

    from cityflow.functions.measures import percent_2dp

    # Every n/d with d up to 80 (which includes every exact half), plus large counts.
    pairs = [(n, d) for d in range(1, 81) for n in range(0, d + 1)]
    pairs += [(n, 1_000_000_007) for n in (0, 1, 5_000_000, 123_456_789, 999_999_999, 1_000_000_007)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", percent_2dp(F.col("n"), F.col("d")).alias("pct"))
    with localcontext() as ctx:
        ctx.prec = 50
        for r in df.collect():
            want = (Decimal(r.n) * 100 / Decimal(r.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert Decimal(str(r.pct)).quantize(Decimal("0.01")) == want, (r.n, r.d, r.pct)
