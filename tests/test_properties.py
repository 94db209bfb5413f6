"""Properties over generated rows (Hypothesis)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.plans.reports import top_salaries
from sluice.plans.requests import route_and_merge

ROWS = st.lists(st.tuples(st.integers(1, 50), st.sampled_from(["eng", "ops", "Eng", "eng ", None]),
                          st.one_of(st.none(), st.integers(0, 5).map(lambda x: x * 1000))), max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5), n=st.integers(1, 4))
def test_top_n_gives_min_n_size_per_group_whatever_the_partitioning(spark, rows, parts, n):
    df = spark.createDataFrame(rows, "user_id bigint, dept string, salary bigint").repartition(parts)
    got = Counter(r.dept for r in top_salaries(df, n).collect())
    sizes = Counter(d for _, d, _ in rows)
    assert got == Counter({d: min(n, c) for d, c in sizes.items()})
    one = Counter(tuple(r) for r in top_salaries(df.coalesce(1), n).collect())
    assert Counter(tuple(r) for r in top_salaries(df, n).collect()) == one


@SETTINGS
@given(lists=st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(-2**40, 2**40)), max_size=5)),
                      max_size=40))
def test_routing_keeps_every_request_once(spark, lists):
    rows = [(i + 1, v) for i, v in enumerate(lists)]
    df = spark.createDataFrame(rows, "request_id bigint, numbers array<bigint>")
    out = route_and_merge(df)
    assert sorted(r.request_id for r in out.collect()) == [i for i, _ in rows]
    empties = {i for i, v in rows if v is None or all(x is None for x in v)}
    assert {r.request_id for r in out.where(F.col("branch") == "empty").collect()} == empties


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 6))
def test_numbering_and_tied_top_n_equal_their_windows(spark, rows, parts):
    from pyspark.sql import Window

    from sluice.operators import relational as R
    df = spark.createDataFrame(rows, "user_id bigint, dept string, salary bigint")
    order = [F.col("salary").desc_nulls_last(), F.col("user_id").asc_nulls_first()]
    got = R.number_within_groups(df, ["dept"], order, "rn", partitions=parts)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("dept").orderBy(*order)))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    ties = R.dense_top_n(df, ["dept"], "salary", 2, "r").select("user_id", "dept", "salary", "r")
    wties = df.withColumn("r", F.dense_rank().over(Window.partitionBy("dept").orderBy(F.col("salary").desc_nulls_last()))) \
        .where("r <= 2")
    assert Counter(tuple(r) for r in ties.collect()) == Counter(tuple(r) for r in wties.collect())
