"""General operators on tiny hand-built inputs with NULL keys, ties and exact boundaries."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coverwise.operators.components import connected_components
from coverwise.operators.history import scd2_intervals
from coverwise.operators.keys import flag_repeated, latest_per_group
from coverwise.operators.quantiles import exact_quantiles
from coverwise.operators.ranking import count_lower_in_group
from coverwise.operators.sequences import count_in_span, next_point, previous_point, session_start

T = dt.datetime


def test_repeat_flags_group_nulls(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c"), (2, "d"), (2, "e")], "k long, v string")
    got = {r.v: r.rep for r in flag_repeated(df, ["k"], "rep").collect()}
    assert got == {"a": True, "b": True, "c": False, "d": True, "e": True}


def test_latest_and_earliest_per_group(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, T(2024, 1, 2), "y"), (1, T(2024, 1, 1), "z"), (None, None, "w")],
                               "k long, t timestamp, v string")
    latest = latest_per_group(df, ["k"], [F.col("t").isNotNull(), F.col("t")], ["k", "t", "v"])
    assert sorted((r.k or 0, r.v) for r in latest.collect()) == [(0, "w"), (1, "y")]
    earliest = latest_per_group(df.filter(F.col("t").isNotNull()), ["k"], [F.col("t")], ["k", "v"], earliest=True)
    assert [r.v for r in earliest.collect()] == ["z"]


def test_previous_and_next_point_cross_hours_and_keep_null_keys(spark):
    pts = spark.createDataFrame([
        ("d", T(2024, 1, 1, 9, 59), 1.0), ("d", T(2024, 1, 1, 10, 1), 2.0), ("d", T(2024, 1, 3, 0, 0), 3.0),
        (None, T(2024, 1, 1, 0, 0), 7.0), (None, T(2024, 1, 2, 0, 0), 8.0),
    ], "k string, t timestamp, v double")
    prev = {(r.k, r.t): (r.prev_t, r.prev_v) for r in previous_point(pts, "k", "t", {"v": "max"}).collect()}
    assert prev[("d", T(2024, 1, 1, 10, 1))] == (T(2024, 1, 1, 9, 59), 1.0)
    assert prev[("d", T(2024, 1, 3))] == (T(2024, 1, 1, 10, 1), 2.0)
    assert prev[(None, T(2024, 1, 2))] == (T(2024, 1, 1), 7.0)
    assert prev[("d", T(2024, 1, 1, 9, 59))] == (None, None)
    with_null = pts.select("k", "t").union(spark.createDataFrame([("d", None)], "k string, t timestamp"))
    nxt = {(r.k, r.t): r.next_t for r in next_point(with_null, "k", "t").collect()}
    assert nxt[("d", None)] == T(2024, 1, 1, 9, 59)
    assert nxt[("d", T(2024, 1, 1, 9, 59))] == T(2024, 1, 1, 10, 1)
    assert nxt[("d", T(2024, 1, 3))] is None and nxt[(None, T(2024, 1, 1))] == T(2024, 1, 2)


def test_exact_quantiles_are_members_at_the_exact_rank(spark):
    values = {"a": [4.0, 1.0, 3.0, 2.0], "b": [5.0] * 7 + [1.0], None: [9.0, 8.0, None], "c": [None]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double")
    quarter = {r.g: r.q for r in exact_quantiles(df, ["g"], "v", 0.25, "q").collect()}
    assert quarter == {"a": 1.0, "b": 5.0, None: 8.0}
    assert {r.g: r.q for r in exact_quantiles(df, ["g"], "v", 1.0, "q").collect()} == {"a": 4.0, "b": 5.0, None: 9.0}


def test_sessions_split_only_beyond_the_gap(spark):
    base = T(2024, 1, 1, 23, 50)
    offsets = [0, 1800, 3601, 3601 + 1800, 3601 + 1800 + 1801]
    pts = spark.createDataFrame([("d", base + dt.timedelta(seconds=s)) for s in offsets], "k string, t timestamp")
    starts = [r.session_start for r in session_start(pts, "k", "t", 1800).orderBy("t").collect()]
    s0, s1, s2 = base, base + dt.timedelta(seconds=3601), base + dt.timedelta(seconds=3601 + 1800 + 1801)
    assert starts == [s0, s0, s1, s1, s2]


def test_scd2_ties_and_null_times(spark):
    df = spark.createDataFrame([
        (1, None, "a"), (1, None, "b"), (1, T(2024, 1, 1), "c"), (1, T(2024, 1, 1), "d"), (1, T(2024, 2, 1), "e"),
        (None, T(2024, 1, 1), "f"), (None, T(2024, 3, 1), "g"),
    ], "k long, t timestamp, v string")
    got = {r.v: (r.valid_to, r.is_current) for r in scd2_intervals(df, "k", "t", ["v"]).collect()}
    assert got == {
        "a": (None, True), "b": (T(2024, 1, 1), False), "c": (T(2024, 1, 1), False), "d": (T(2024, 2, 1), False),
        "e": (None, True), "f": (T(2024, 3, 1), False), "g": (None, True),
    }


def test_counts_in_a_span_of_days(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 12, 30), dt.date(2024, 12, 31)]
    df = spark.createDataFrame([(1, d) for d in days] + [(2, dt.date(2024, 1, 1))], "k long, d date")
    got = {(r.k, r.d): r.in_span for r in count_in_span(df.groupBy("k", "d").count(), "k", "d", "count", 365).collect()}
    assert got == {(1, days[0]): 3, (1, days[2]): 2, (1, days[3]): 1, (2, days[0]): 1}


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_ranks_equal_brute_force_with_many_ties(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 30))) for _ in range(rng.randint(1, 300))]
    df = spark.createDataFrame(rows, "g string, x double")
    got = sorted((r.g or "", r.x, r.lower_count, r.group_size)
                 for r in count_lower_in_group(df, ["g"], "x", buckets=8).collect())
    expected = sorted((g or "", x, sum(1 for h, y in rows if h == g and y < x), sum(1 for h, _ in rows if h == g))
                      for g, x in rows)
    assert got == expected


def test_components_of_a_small_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "id long")
    edges = spark.createDataFrame([(5, 3), (3, 7), (7, 2), (8, 6)], "src long, dst long")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 5: 2, 7: 2, 4: 4, 6: 6, 8: 6}
