"""Jobs over integer-list requests: maxima, parity lists and draws.

Every request gets a repeatable draw from its id (see
``sluice.functions.draws``), so results never depend on partitioning,
ordering or reruns. Everything is a projection or a partial
aggregation: no per-row Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_ZONE, local_weekday
from ..functions.draws import draw_int
from ..functions.lists import filter_parity_elements, fixed_parity_list, parity_of, parity_range
from ..operators.routing import keep_weekend, route, branch_value
from ..sources.dataset import read_table

SEED = 0


def max_per_request(requests: DataFrame) -> DataFrame:
    """Greatest non-NULL element of each request's list (NULL if none)."""
    return requests.select("request_id", F.array_max("numbers").alias("max_value"))


def overall_max(requests: DataFrame) -> DataFrame:
    """Exactly one row: the greatest element over all lists."""
    return requests.agg(F.max(F.array_max("numbers")).alias("max_value"))


def parity_elements(requests: DataFrame, parity: str = "even") -> DataFrame:
    """One row per element of the given parity, with its 1-based position."""
    picked = requests.select("request_id", F.explode(filter_parity_elements("numbers", parity)).alias("e"))
    return picked.select("request_id", F.col("e.position").alias("position"), F.col("e.value").alias("value"))


def draws(requests: DataFrame, lo: int = 0, hi: int = 20, seed=SEED) -> DataFrame:
    return requests.select("request_id", draw_int("request_id", lo, hi, seed).alias("drawn"))


def draw_distribution(requests: DataFrame, lo: int = 0, hi: int = 20, seed=SEED) -> DataFrame:
    """How many requests drew each value, and their share of all requests."""
    counts = draws(requests, lo, hi, seed).groupBy("drawn").agg(F.count(F.lit(1)).alias("requests"))
    # ``counts`` has at most hi - lo + 1 rows, so a window over all of it is tiny
    total = F.sum("requests").over(Window.partitionBy())
    return counts.select("drawn", "requests", (F.col("requests") / total).cast("double").alias("share"))


def weekend_parity_lists(requests: DataFrame, zone: str = DEFAULT_ZONE, lo: int = 0, hi: int = 20,
                         seed=SEED) -> DataFrame:
    """Gate on the local weekend, draw, branch on parity, list same-parity numbers below the draw.

    Gate, draw, branch and list are one filter and one projection: a
    single stage with no shuffle.
    """
    kept = keep_weekend(requests, "requested_at", zone)
    drawn = draw_int("request_id", lo, hi, seed)
    return (kept.select("request_id", "requested_at", local_weekday("requested_at", zone).alias("local_weekday"),
                        drawn.alias("drawn"))
            .withColumn("branch", parity_of("drawn"))
            .withColumn("parity_list", parity_range("drawn")))


def even_odd_lists(requests: DataFrame, lo: int = 0, hi: int = 10, below: int = 10, seed=SEED) -> DataFrame:
    """Ungated: draw, branch on parity, return the fixed list of that parity below ``below``."""
    out = requests.select("request_id", draw_int("request_id", lo, hi, seed).alias("drawn"))
    out = out.withColumn("branch", parity_of("drawn"))
    return out.withColumn("parity_list", F.when(F.col("branch") == "even", fixed_parity_list("even", below))
                          .otherwise(fixed_parity_list("odd", below)))


def route_and_merge(requests: DataFrame, lo: int = 0, hi: int = 20, seed=SEED) -> DataFrame:
    """Route each request to 'empty', 'even' or 'odd', compute per branch, merge back."""
    base = requests.select("request_id", "numbers", draw_int("request_id", lo, hi, seed).alias("drawn"))
    has_value = F.exists(F.coalesce(F.col("numbers"), F.array()), lambda x: x.isNotNull())
    labeled = route(base, [("empty", ~has_value), ("even", F.pmod("drawn", F.lit(2)) == 0)], "odd")
    empty_list = F.array().cast("array<bigint>")

    return labeled.select("request_id", "branch", "drawn", branch_value({
        "empty": empty_list, "even": parity_range("drawn", 0), "odd": parity_range("drawn", 1)}).alias("parity_list"))


def apply_user_step(df: DataFrame, step: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
    """Run a user's DataFrame-to-DataFrame step with positional and keyword arguments."""
    return df.transform(step, *args, **kwargs)


def scaled_max_step(df: DataFrame, factor: int, offset: int, *, label: str = "scaled", min_len: int = 0) -> DataFrame:
    """An example user step: each request's maximum times ``factor`` plus ``offset``.

    Requests with fewer than ``min_len`` elements are labelled 'short'.
    """
    return df.select(
        "request_id",
        F.array_max("numbers").alias("max_value"),
        (F.array_max("numbers") * F.lit(factor) + F.lit(offset)).alias("scaled_max"),
        F.when(F.coalesce(F.size("numbers"), F.lit(0)) < min_len, F.lit("short")).otherwise(F.lit(label)).alias("label"),
    )


# ------------------------------------------------ jobs over a data folder

def _req(spark, d):
    return read_table(spark, d, "number_requests")


def max_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_per_request(_req(spark, data_dir))


def overall_max_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return overall_max(_req(spark, data_dir))


def parity_filter_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parity_elements(_req(spark, data_dir), "even")


def draw_int_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return draws(_req(spark, data_dir))


def draw_parity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return draw_distribution(_req(spark, data_dir))


def weekend_parity_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_parity_lists(_req(spark, data_dir))


def even_odd_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return even_odd_lists(_req(spark, data_dir))


def route_and_merge_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_and_merge(_req(spark, data_dir))


def user_step_with_args(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example step applied with two positional and two keyword arguments."""
    return apply_user_step(_req(spark, data_dir), scaled_max_step, 3, 1, label="scaled", min_len=2)


# ------------------------------------------- check SQL (DuckDB dialect)
# drawn: the first 8 hex digits of md5('0:' || request_id) as an integer,
# modulo the number of possible values.

_DRAW_20 = "CAST(('0x' || substr(md5('0:' || CAST(request_id AS VARCHAR)), 1, 8)) AS BIGINT) % 21"
_DRAW_10 = "CAST(('0x' || substr(md5('0:' || CAST(request_id AS VARCHAR)), 1, 8)) AS BIGINT) % 11"
_LOCAL = "make_timestamp(epoch_us(requested_at)) + INTERVAL 330 MINUTE"

MAX_NUMBER_CHECK_SQL = "SELECT request_id, list_max(numbers) AS max_value FROM number_requests"

OVERALL_MAX_NUMBER_CHECK_SQL = "SELECT max(list_max(numbers)) AS max_value FROM number_requests"

PARITY_FILTER_NUMBERS_CHECK_SQL = """
SELECT request_id, CAST(position AS INTEGER) AS position, value FROM (
  SELECT request_id, generate_subscripts(numbers, 1) AS position, unnest(numbers) AS value FROM number_requests)
WHERE value IS NOT NULL AND ((value % 2) + 2) % 2 = 0
"""

DRAW_INT_PER_REQUEST_CHECK_SQL = f"SELECT request_id, {_DRAW_20} AS drawn FROM number_requests"

DRAW_PARITY_DISTRIBUTION_CHECK_SQL = f"""
SELECT drawn, count(*) AS requests, count(*) / (SELECT count(*) FROM number_requests) AS share
FROM (SELECT {_DRAW_20} AS drawn FROM number_requests) GROUP BY drawn
"""

WEEKEND_PARITY_LISTS_CHECK_SQL = f"""
SELECT request_id, requested_at, CAST(isodow({_LOCAL}) - 1 AS INTEGER) AS local_weekday, drawn,
       CASE WHEN drawn % 2 = 0 THEN 'even' ELSE 'odd' END AS branch,
       list_filter(range(0, drawn), lambda x: x % 2 = drawn % 2) AS parity_list
FROM (SELECT *, {_DRAW_20} AS drawn FROM number_requests)
WHERE isodow({_LOCAL}) >= 6
"""

EVEN_ODD_LISTS_CHECK_SQL = f"""
SELECT request_id, drawn, CASE WHEN drawn % 2 = 0 THEN 'even' ELSE 'odd' END AS branch,
       CASE WHEN drawn % 2 = 0 THEN [0, 2, 4, 6, 8]::BIGINT[] ELSE [1, 3, 5, 7, 9]::BIGINT[] END AS parity_list
FROM (SELECT request_id, {_DRAW_10} AS drawn FROM number_requests)
"""

ROUTE_AND_MERGE_REQUESTS_CHECK_SQL = f"""
SELECT request_id, branch, drawn,
       CASE WHEN branch = 'empty' THEN []::BIGINT[]
            ELSE list_filter(range(0, drawn), lambda x: x % 2 = drawn % 2) END AS parity_list
FROM (SELECT request_id, drawn,
             CASE WHEN numbers IS NULL OR len(list_filter(numbers, lambda x: x IS NOT NULL)) = 0 THEN 'empty'
                  WHEN drawn % 2 = 0 THEN 'even' ELSE 'odd' END AS branch
      FROM (SELECT *, {_DRAW_20} AS drawn FROM number_requests))
"""

USER_STEP_WITH_ARGS_CHECK_SQL = """
SELECT request_id, list_max(numbers) AS max_value, list_max(numbers) * 3 + 1 AS scaled_max,
       CASE WHEN coalesce(len(numbers), 0) < 2 THEN 'short' ELSE 'scaled' END AS label
FROM number_requests
"""
