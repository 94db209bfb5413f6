"""Reports and audits over the landing store's object listing.

Listing reports (storage, versions, arrivals, newest per folder) are
grouped aggregations. The audits replay the newest-file load: for every
run instant they find which version the load would have picked -- the
latest ``updated_at`` among loadable versions visible at that instant,
ties to the smallest name -- with the interval stabbing operator, so the
answer for thousands of runs costs two equi-joins, not a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.asof import stab_min
from ..sources import landing as L
from ..sources.dataset import read_table

BUCKET = "landing-zone-01"
STUDENT_PREFIX = "students/"
LOAD_DAG_SUFFIX = "load_latest_students"
LOAD_TASK = "get_latest_file"


def prefix_storage_summary(objects: DataFrame) -> DataFrame:
    """Live objects, bytes, empty objects and newest update per bucket and top folder."""
    live = objects.where(L.is_live()).withColumn("top_prefix", L.top_prefix())
    return live.groupBy("bucket", "top_prefix").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes"),
        F.count(F.when(F.col("size_bytes") == 0, F.lit(1))).alias("empty_objects"),
        F.max("updated_at").alias("newest_update"))


def object_version_history(objects: DataFrame) -> DataFrame:
    """Versions, first creation, last update, bytes and live version per object name."""
    live_pick = F.max(F.when(L.is_live(), F.struct("generation", "object_id")))
    return (objects.groupBy("bucket", "name")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("created_at").alias("first_created"),
                 F.max("updated_at").alias("last_updated"), F.sum("size_bytes").alias("total_bytes"),
                 live_pick.alias("_live"))
            .select("bucket", "name", "versions", "first_created", "last_updated", "total_bytes",
                    F.col("_live.object_id").alias("live_object_id")))


def latest_live_object_per_prefix(objects: DataFrame) -> DataFrame:
    """The newest live, loadable object of every bucket and top-level folder."""
    cands = objects.where(L.is_live() & L.is_loadable()).withColumn("top_prefix", L.top_prefix())
    return L.newest_per(cands, ["bucket", "top_prefix"], ["object_id", "name", "updated_at"])


def daily_object_arrivals(objects: DataFrame) -> DataFrame:
    """Versions and bytes written per UTC day, bucket and top-level folder."""
    return (objects.groupBy(F.to_date("created_at").alias("day"), "bucket", L.top_prefix().alias("top_prefix"))
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("size_bytes").alias("bytes")))


def load_runs(runs: DataFrame, successful_only: bool = False) -> DataFrame:
    """Tries of the newest-file load's listing task that started."""
    cond = (F.col("dag_id").endswith(LOAD_DAG_SUFFIX) & (F.col("task_id") == LOAD_TASK)
            & F.col("start_date").isNotNull())
    if successful_only:
        cond = cond & (F.col("state") == "success")
    return runs.where(cond).select("task_run_id", "start_date")


def choice_as_of(objects: DataFrame, points: DataFrame, t: str, key: str,
                 bucket: str = BUCKET, prefix: str = STUDENT_PREFIX) -> DataFrame:
    """For each point, the version the newest-file load would pick at instant ``t``.

    Returns ``key, object_id, name`` for the points that saw a candidate.
    """
    cands = L.candidates(objects, bucket, prefix).select(
        "updated_at", "deleted_at",
        F.struct((-F.unix_micros("updated_at")).alias("u"), F.col("name").alias("name"),
                 F.col("object_id").alias("object_id")).alias("pick"))
    best = stab_min(cands, points, "updated_at", "deleted_at", "pick", t, key)
    return best.select(key, F.col("pick.object_id").alias("object_id"), F.col("pick.name").alias("name"))


def object_chosen_per_run(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """Which version each run of the newest-file load would have loaded."""
    pts = load_runs(runs)
    chosen = choice_as_of(objects, pts, "start_date", "task_run_id")
    return pts.join(chosen, "task_run_id", "left").select("task_run_id", "start_date", "object_id", "name")


def repeated_load_audit(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """How often successful runs chose each version (above 1 = appended twice)."""
    pts = load_runs(runs, successful_only=True)
    chosen = choice_as_of(objects, pts, "start_date", "task_run_id")
    return (pts.join(chosen, "task_run_id").groupBy("object_id", "name")
            .agg(F.count(F.lit(1)).alias("times_chosen"), F.min("start_date").alias("first_run"),
                 F.max("start_date").alias("last_run")))


def skipped_objects_audit(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """Loadable student versions updated during the load's active period that no run chose."""
    pts = load_runs(runs, successful_only=True)
    chosen = choice_as_of(objects, pts, "start_date", "task_run_id").select("object_id").distinct()
    span = pts.agg(F.min("start_date").alias("_lo"), F.max("start_date").alias("_hi")).first()
    if span is None or span["_lo"] is None:
        return L.candidates(objects, BUCKET, STUDENT_PREFIX).select("object_id", "name", "updated_at").limit(0)
    cands = L.candidates(objects, BUCKET, STUDENT_PREFIX).where(
        (F.col("updated_at") >= F.lit(span["_lo"])) & (F.col("updated_at") <= F.lit(span["_hi"])))
    return cands.join(chosen, "object_id", "left_anti").select("object_id", "name", "updated_at")


def load_freshness(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """How old the object each newest-file run picked was when the run started.

    One row per run of the listing task; the age is NULL when nothing was
    visible. A large age means no new file had arrived and the run
    appended an old object again.
    """
    pts = runs.where(F.col("dag_id").endswith(LOAD_DAG_SUFFIX) & (F.col("task_id") == LOAD_TASK)
                     & F.col("start_date").isNotNull()).select("task_run_id", "dag_id", "start_date")
    cands = L.candidates(objects, BUCKET, STUDENT_PREFIX).select(
        "updated_at", "deleted_at",
        F.struct((-F.unix_micros("updated_at")).alias("u"), F.col("name").alias("name"),
                 F.col("object_id").alias("object_id"), F.col("updated_at").alias("updated_at")).alias("pick"))
    best = stab_min(cands, pts, "updated_at", "deleted_at", "pick", "start_date", "task_run_id")
    out = pts.join(best, "task_run_id", "left")
    age = (F.unix_micros("start_date") - F.unix_micros(F.col("pick.updated_at"))).cast("double") / 1_000_000.0
    return out.select("task_run_id", "dag_id", "start_date", F.col("pick.object_id").alias("object_id"),
                      F.col("pick.name").alias("name"), age.alias("object_age_seconds"))


# ------------------------------------------------ jobs over a data folder


def load_freshness_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_freshness(_obj(spark, data_dir), read_table(spark, data_dir, "task_runs"))

def _obj(spark, d):
    return read_table(spark, d, "landing_objects")


def list_objects_under_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.list_objects(_obj(spark, data_dir), BUCKET, STUDENT_PREFIX)


def prefix_storage_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prefix_storage_summary(_obj(spark, data_dir))


def object_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return object_version_history(_obj(spark, data_dir))


def latest_live_object_per_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_live_object_per_prefix(_obj(spark, data_dir))


def daily_object_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_object_arrivals(_obj(spark, data_dir))


def object_chosen_per_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return object_chosen_per_run(_obj(spark, data_dir), read_table(spark, data_dir, "task_runs"))


def repeated_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_load_audit(_obj(spark, data_dir), read_table(spark, data_dir, "task_runs"))


def skipped_objects_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return skipped_objects_audit(_obj(spark, data_dir), read_table(spark, data_dir, "task_runs"))


# ------------------------------------------- check SQL (DuckDB dialect)

_LOADABLE = "size_bytes > 0 AND NOT regexp_matches(name, '(^|/)[_.]')"
_CANDS = f"SELECT * FROM landing_objects WHERE bucket = 'landing-zone-01' AND starts_with(name, 'students/') AND {_LOADABLE}"
_RUNS = ("SELECT task_run_id, start_date, state FROM task_runs WHERE dag_id LIKE '%load_latest_students' "
         "AND task_id = 'get_latest_file' AND start_date IS NOT NULL")
_CHOSEN = f"""
WITH runs AS ({_RUNS}), cands AS ({_CANDS}),
hits AS (SELECT r.task_run_id, r.start_date, r.state, c.object_id, c.name,
                row_number() OVER (PARTITION BY r.task_run_id ORDER BY c.updated_at DESC, c.name ASC) AS rn
         FROM runs r LEFT JOIN cands c ON c.updated_at <= r.start_date
              AND (c.deleted_at IS NULL OR c.deleted_at > r.start_date))
"""

LIST_OBJECTS_UNDER_PREFIX_CHECK_SQL = f"""
SELECT object_id, name, size_bytes, updated_at FROM landing_objects
WHERE bucket = 'landing-zone-01' AND starts_with(name, 'students/') AND deleted_at IS NULL AND {_LOADABLE}
"""

PREFIX_STORAGE_SUMMARY_CHECK_SQL = """
SELECT bucket, regexp_extract(name, '^[^/]*/?', 0) AS top_prefix, count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_objects, max(updated_at) AS newest_update
FROM landing_objects WHERE deleted_at IS NULL GROUP BY 1, 2
"""

OBJECT_VERSION_HISTORY_CHECK_SQL = """
SELECT bucket, name, count(*) AS versions, min(created_at) AS first_created, max(updated_at) AS last_updated,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       arg_max(object_id, generation) FILTER (WHERE deleted_at IS NULL) AS live_object_id
FROM landing_objects GROUP BY bucket, name
"""

LATEST_LIVE_OBJECT_PER_PREFIX_CHECK_SQL = f"""
SELECT bucket, top_prefix, object_id, name, updated_at FROM (
  SELECT *, regexp_extract(name, '^[^/]*/?', 0) AS top_prefix,
         row_number() OVER (PARTITION BY bucket, regexp_extract(name, '^[^/]*/?', 0)
                            ORDER BY updated_at DESC, name ASC) AS rn
  FROM landing_objects WHERE deleted_at IS NULL AND {_LOADABLE}) WHERE rn = 1
"""

DAILY_OBJECT_ARRIVALS_CHECK_SQL = """
SELECT CAST(make_timestamp(epoch_us(created_at)) AS DATE) AS day, bucket,
       regexp_extract(name, '^[^/]*/?', 0) AS top_prefix, count(*) AS versions, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM landing_objects GROUP BY 1, 2, 3
"""

OBJECT_CHOSEN_PER_RUN_CHECK_SQL = _CHOSEN + "SELECT task_run_id, start_date, object_id, name FROM hits WHERE rn = 1"

REPEATED_LOAD_AUDIT_CHECK_SQL = _CHOSEN + """
SELECT object_id, name, count(*) AS times_chosen, min(start_date) AS first_run, max(start_date) AS last_run
FROM hits WHERE rn = 1 AND state = 'success' AND object_id IS NOT NULL GROUP BY object_id, name
"""

SKIPPED_OBJECTS_AUDIT_CHECK_SQL = _CHOSEN + f"""
, ok AS (SELECT * FROM hits WHERE rn = 1 AND state = 'success')
SELECT c.object_id, c.name, c.updated_at FROM ({_CANDS}) c
WHERE c.updated_at >= (SELECT min(start_date) FROM ok) AND c.updated_at <= (SELECT max(start_date) FROM ok)
  AND c.object_id NOT IN (SELECT object_id FROM ok WHERE object_id IS NOT NULL)
"""

LOAD_FRESHNESS_PER_RUN_CHECK_SQL = f"""
WITH runs AS (SELECT task_run_id, dag_id, start_date FROM task_runs WHERE dag_id LIKE '%load_latest_students'
              AND task_id = 'get_latest_file' AND start_date IS NOT NULL),
cands AS ({_CANDS}),
hits AS (SELECT r.task_run_id, r.dag_id, r.start_date, c.object_id, c.name, c.updated_at,
                row_number() OVER (PARTITION BY r.task_run_id ORDER BY c.updated_at DESC, c.name ASC) AS rn
         FROM runs r LEFT JOIN cands c ON c.updated_at <= r.start_date
              AND (c.deleted_at IS NULL OR c.deleted_at > r.start_date))
SELECT task_run_id, dag_id, start_date, object_id, name,
       (epoch_us(start_date) - epoch_us(updated_at)) / 1000000.0 AS object_age_seconds
FROM hits WHERE rn = 1
"""
