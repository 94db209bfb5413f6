"""Operators on small hand-made rows, checked against expected values or
a brute-force computation in plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.functions.calendar import local_weekday
from sluice.functions.draws import draw_int, hash_prefix_value
from sluice.functions.lists import parity_range
from sluice.operators import relational as R
from sluice.operators.asof import stab_min
from sluice.operators.intervals import count_in_intervals
from sluice.operators.routing import merge_branches, route, split_branches
from sluice.plans.reports import student_averages, top_salaries
from tests.plan_text import plan_text

def bag(df):
    """Rows as a multiset (order-free, NULL-safe)."""
    return Counter(tuple(r) for r in df.collect())


STUDENTS = [
    ("S1", 2.0, 90.0, 7.0), ("S1", 4.0, 80.0, None), ("S2", 0.0, 100.0, 8.0), ("S2", 0.0, 100.0, 8.0),
    ("S2", 3.0, 70.0, 5.0), ("S3", None, None, None), (None, 1.5, 50.0, 6.5),
]
STUDENT_SCHEMA = "student_id string, study_hours_per_day double, attendance_percentage double, sleep_hours double"
EMPLOYEES = [(1, "eng", 900), (2, "eng", 800), (3, "eng", 700), (4, "eng", 700), (5, "eng", None),
             (6, "ops", 500), (7, "ops", None), (8, None, 300)]


def test_student_averages_fixture(spark):
    got = {r[0]: tuple(r[1:]) for r in student_averages(spark.createDataFrame(STUDENTS, STUDENT_SCHEMA)).collect()}
    assert got == {"S1": (3.0, 85.0, 7.0), "S2": (1.0, 90.0, 7.0), "S3": (None, None, None), None: (1.5, 50.0, 6.5)}


def test_top_salaries_fixture(spark):
    df = spark.createDataFrame(EMPLOYEES, "user_id bigint, dept string, salary bigint")
    assert sorted(r.user_id for r in top_salaries(df).collect()) == [1, 2, 3, 6, 7, 8]


def test_top_salaries_plan_limits_before_the_shuffle(spark):
    df = spark.createDataFrame(EMPLOYEES, "user_id bigint, dept string, salary bigint")
    plan = plan_text(top_salaries(df))
    assert "WindowGroupLimit" in plan


def _hot_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        dept = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None, "A", "a "])
        salary = rnd.choice([None, 1000, 2000, 2000, 3000]) if rnd.random() < 0.3 else rnd.randint(0, 50) * 1000
        rows.append((rnd.randint(1, 400), dept, salary))
    return rows


def test_number_within_groups_matches_a_window(spark):
    df = spark.createDataFrame(_hot_rows(), "user_id bigint, dept string, salary bigint")
    order = [F.col("salary").desc_nulls_last(), F.col("user_id").asc_nulls_first()]
    got = R.number_within_groups(df, ["dept"], order, "rn", partitions=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("dept").orderBy(*order)))
    assert bag(got) == bag(want)


def test_dense_top_n_keeps_every_tie(spark):
    df = spark.createDataFrame(_hot_rows(), "user_id bigint, dept string, salary bigint")
    got = R.dense_top_n(df, ["dept"], "salary", 3, "r").select("user_id", "dept", "salary", "r")
    w = Window.partitionBy("dept").orderBy(F.col("salary").desc_nulls_last())
    want = df.withColumn("r", F.dense_rank().over(w)).where("r <= 3")
    assert bag(got) == bag(want)


def test_stab_min_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    intervals = []
    for i in range(300):
        s = base + dt.timedelta(seconds=rnd.randint(0, 10_000_000), microseconds=rnd.randint(0, 999_999))
        e = None if rnd.random() < 0.5 else s + dt.timedelta(seconds=rnd.randint(-10, 3_000_000))
        intervals.append((s, e, rnd.randint(0, 50), i))
    points = [(j, base + dt.timedelta(seconds=rnd.randint(-100, 12_000_000))) for j in range(400)]
    points += [(1000 + k, iv[0]) for k, iv in enumerate(intervals[:50])]       # exactly at a start
    points += [(2000 + k, iv[1]) for k, iv in enumerate(intervals[:50]) if iv[1]]  # exactly at an end
    idf = spark.createDataFrame(intervals, "s timestamp, e timestamp, u int, i int") \
        .withColumn("pay", F.struct("u", "i"))
    pdf = spark.createDataFrame(points, "k int, t timestamp")
    got = {r.k: (None if r.pay is None else (r.pay.u, r.pay.i))
           for r in stab_min(idf, pdf, "s", "e", "pay", "t", "k").collect()}
    for k, t in points:
        live = [(u, i) for s, e, u, i in intervals if s <= t and (e is None or t < e)]
        assert got.get(k) == (min(live) if live else None), k


def test_count_in_intervals_matches_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2025, 3, 1)
    pts = [(base + dt.timedelta(seconds=rnd.randint(0, 20 * 86400)),) for _ in range(2000)] + [(None,)]
    ivs = []
    for i in range(60):
        s = base + dt.timedelta(days=rnd.randint(0, 20), seconds=rnd.choice([0, 0, rnd.randint(0, 86399)]))
        ivs.append((i, s, s + dt.timedelta(seconds=rnd.randint(0, 5 * 86400))))
    got = {r.i: r.rows_in_interval for r in count_in_intervals(
        spark.createDataFrame(pts, "t timestamp"), "t",
        spark.createDataFrame(ivs, "i int, s timestamp, e timestamp"), "s", "e").collect()}
    for i, s, e in ivs:
        assert got[i] == sum(1 for (t,) in pts if t is not None and s <= t < e)


def test_newest_per_key_prefers_non_null_latest(spark):
    rows = [(1, None, "x"), (1, dt.datetime(2025, 1, 1), "y"), (2, None, "z")]
    df = spark.createDataFrame(rows, "k int, ts timestamp, v string")
    order = F.struct(F.col("ts").isNull().alias("a"), (-F.unix_micros("ts")).alias("b"))
    got = {r.k: r.v for r in R.newest_per_key(df, ["k"], order).collect()}
    assert got == {1: "y", 2: "z"}


def test_duplicate_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "b")], "a int, b string")
    assert [tuple(r) for r in R.duplicate_rows(df).collect()] == [(1, None, 2)]


def test_draw_is_md5_based_and_covers_both_ends(spark):
    df = spark.range(0, 20000).withColumn("d", draw_int("id", 0, 20)).withColumn("h", hash_prefix_value("id"))
    import hashlib
    for r in df.where("id < 50").collect():
        h = int(hashlib.md5(f"0:{r.id}".encode()).hexdigest()[:8], 16)
        assert r.h == h and r.d == h % 21
    assert sorted(r.d for r in df.select("d").distinct().collect()) == list(range(21))


def test_draw_does_not_depend_on_partitioning(spark):
    a = spark.range(0, 5000, numPartitions=1).select("id", draw_int("id", 0, 20).alias("d"))
    b = spark.range(0, 5000, numPartitions=13).repartition(7).select("id", draw_int("id", 0, 20).alias("d"))
    assert bag(a) == bag(b)


@pytest.mark.parametrize("n,expected", [(0, []), (1, []), (2, [0]), (7, [1, 3, 5]), (10, [0, 2, 4, 6, 8]),
                                        (20, list(range(0, 20, 2)))])
def test_parity_range(spark, n, expected):
    assert spark.range(1).select(parity_range(F.lit(n)).alias("l")).first().l == expected


@pytest.mark.parametrize("ts,weekday", [("2025-09-19 18:29:59", 4), ("2025-09-19 18:30:00", 5),
                                        ("2025-09-21 18:29:59", 6), ("2025-09-21 18:30:00", 0)])
def test_local_weekday_boundaries(spark, ts, weekday):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(ts),)], "ts timestamp")
    assert df.select(local_weekday("ts").alias("w")).first().w == weekday


def test_route_then_merge_keeps_every_row_once(spark):
    df = spark.range(0, 500).withColumn("v", F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") - 250))
    routed = route(df, [("neg", F.col("v") < 0), ("even", F.pmod("v", F.lit(2)) == 0), ("never", F.lit(False))], "rest")
    parts = split_branches(routed, ["neg", "even", "never", "rest"])
    merged = merge_branches(*parts.values())
    assert bag(merged.select("id")) == bag(df.select("id"))
    assert parts["never"].count() == 0
    assert routed.where(F.col("v").isNull() & (F.col("branch") != "rest")).count() == 0
