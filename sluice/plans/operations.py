"""Operational reports over the orchestrator's task-try records.

A *task instance* is one ``(dag_id, run_id, task_id)``; each try of it is
a row with its own ``task_run_id`` and ``try_number``. Rows may be
exported late, so nothing here depends on row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_ZONE, is_local_weekend, local_weekday
from ..functions.context import stamp_run
from ..operators.intervals import count_in_intervals
from ..operators.relational import nearest_value
from ..sources.dataset import read_table
from .reports import student_averages

INSTANCE = ["dag_id", "run_id", "task_id"]


def _runs(spark, d):
    return read_table(spark, d, "task_runs")


def duration_seconds() -> Column:
    """end_date minus start_date in fractional seconds (as stored, may be negative)."""
    return (F.unix_micros("end_date") - F.unix_micros("start_date")).cast("double") / 1_000_000.0


def timed_tries(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()) \
        .withColumn("duration", duration_seconds())


def task_run_durations(runs: DataFrame) -> DataFrame:
    """Count, mean, maximum and total duration of timed tries per task."""
    return (timed_tries(runs).groupBy("dag_id", "task_id")
            .agg(F.count(F.lit(1)).alias("tries"), F.avg("duration").alias("avg_seconds"),
                 F.max("duration").alias("max_seconds"), F.sum("duration").alias("total_seconds")))


def task_failure_rate_daily(runs: DataFrame) -> DataFrame:
    """Tries, failures and retries per workflow and UTC start day."""
    started = runs.where(F.col("start_date").isNotNull())
    out = (started.groupBy("dag_id", F.to_date("start_date").alias("day"))
           .agg(F.count(F.lit(1)).alias("tries"),
                F.count(F.when(F.col("state") == "failed", F.lit(1))).alias("failed"),
                F.count(F.when(F.col("state") == "up_for_retry", F.lit(1))).alias("retried")))
    return out.withColumn("failure_share", (F.col("failed") / F.col("tries")).cast("double"))


def _latest_try_order() -> Column:
    return F.struct(F.col("try_number").alias("t"), F.col("task_run_id").alias("r"))


def latest_task_instance_state(runs: DataFrame) -> DataFrame:
    """The latest try of every task instance (greatest try_number, then task_run_id)."""
    packed = F.struct("try_number", "state", "start_date", "end_date")
    out = runs.groupBy(*INSTANCE).agg(F.max_by(packed, _latest_try_order()).alias("_l"))
    return out.select(*INSTANCE, "_l.try_number", "_l.state", "_l.start_date", "_l.end_date")


def retried_task_instances(runs: DataFrame) -> DataFrame:
    """Instances with two or more distinct try numbers, and whether they recovered."""
    out = (runs.groupBy(*INSTANCE)
           .agg(F.count(F.lit(1)).alias("tries"), F.min("try_number").alias("_first"),
                F.max("try_number").alias("final_try"),
                F.max_by("state", _latest_try_order()).alias("final_state"))
           .where(F.col("_first") < F.col("final_try")))
    return out.select(*INSTANCE, "tries", "final_try", "final_state",
                      (F.coalesce(F.col("final_state") == "success", F.lit(False))).alias("recovered"))


def retry_recovery_by_operator(runs: DataFrame) -> DataFrame:
    """Per operator: task instances that needed a retry and the share a retry recovered."""
    ops = runs.groupBy(*INSTANCE).agg(F.max_by("operator", _latest_try_order()).alias("operator"),
                                      F.min("try_number").alias("_first"), F.max("try_number").alias("_last"),
                                      F.max_by("state", _latest_try_order()).alias("_final"))
    retried = ops.where(F.col("_first") < F.col("_last"))
    out = retried.groupBy("operator").agg(F.count(F.lit(1)).alias("retried_instances"),
                                          F.count(F.when(F.col("_final") == "success", F.lit(1))).alias("recovered"))
    return out.withColumn("recovery_share", (F.col("recovered") / F.col("retried_instances")).cast("double"))


def host_failure_rates(runs: DataFrame) -> DataFrame:
    """Tries and failures per worker host (tries without a host are left out)."""
    hosted = runs.where(F.col("hostname").isNotNull())
    out = hosted.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("tries"),
        F.count(F.when(F.col("state") == "failed", F.lit(1))).alias("failed"),
        F.count(F.when(F.col("state") == "up_for_retry", F.lit(1))).alias("retried"))
    return out.withColumn("failure_share", ((F.col("failed") + F.col("retried")) / F.col("tries")).cast("double"))


def missing_daily_runs(runs: DataFrame, last_day: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Days without a scheduled or backfill run, per daily workflow.

    A workflow is daily when it has a scheduled run; its calendar runs
    from the UTC date of its first scheduled logical_date to ``last_day``.
    """
    day = F.to_date("logical_date")
    starts = (runs.where(F.col("run_type") == "scheduled").groupBy("dag_id")
              .agg(F.min(day).alias("_first")).where(F.col("_first") <= F.lit(last_day)))
    calendar = starts.select("dag_id", F.explode(F.sequence("_first", F.lit(last_day))).alias("missing_day"))
    filled = (runs.where(F.col("run_type").isin("scheduled", "backfill"))
              .select("dag_id", day.alias("missing_day")).distinct())
    return calendar.join(filled, ["dag_id", "missing_day"], "left_anti")


def weekend_runs_by_dag(runs: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct runs per workflow and how many fall on a local weekend."""
    return runs.groupBy("dag_id").agg(
        F.countDistinct("run_id").alias("runs"),
        F.countDistinct(F.when(is_local_weekend("logical_date", zone), F.col("run_id"))).alias("weekend_runs"))


def weekend_gate_audit(runs: DataFrame, zone: str = DEFAULT_ZONE, dag_suffix: str = "weekend_parity",
                       branch_tasks=("even_list", "odd_list")) -> DataFrame:
    """Did the gated workflow run a branch exactly on local weekends?"""
    gated = runs.where(F.col("dag_id").endswith(dag_suffix))
    ran = F.col("task_id").isin(*branch_tasks) & (F.col("state") == "success")
    per_run = gated.groupBy("dag_id", "run_id").agg(
        F.min("logical_date").alias("_ld"),
        F.bool_or(F.coalesce(ran, F.lit(False))).alias("branch_ran"))
    wd = local_weekday("_ld", zone)
    return (per_run.withColumn("local_weekday", wd).withColumn("gate_open", F.col("local_weekday") >= 5)
            .select("dag_id", "run_id", "local_weekday", "gate_open", "branch_ran",
                    (F.col("gate_open") == F.col("branch_ran")).alias("consistent")))


# Arguments the context-printing task is called with: two positional and
# two keyword arguments.
CONTEXT_ARGS = {"arg_1": 101, "arg_2": 100}
CONTEXT_KWARGS = {"primary_skill": "GCP", "secondary_skill": "Python"}


def task_context_rows(runs: DataFrame, task_id: str = "print_context", dag_suffix: str = "context_vars",
                      args: dict = CONTEXT_ARGS, kwargs: dict = CONTEXT_KWARGS) -> DataFrame:
    """One context record per try of the context-printing task.

    Run start and end are aggregated per run (earliest start, latest end,
    NULL end while any try is running) and joined to the task's tries.
    """
    dags = runs.where(F.col("dag_id").endswith(dag_suffix))
    per_run = dags.groupBy("dag_id", "run_id").agg(
        F.min("start_date").alias("run_start"),
        F.when(F.bool_or(F.col("state") == "running"), F.lit(None).cast("timestamp"))
         .otherwise(F.max("end_date")).alias("run_end"))
    tries = dags.where(F.col("task_id") == task_id)
    joined = tries.join(per_run, ["dag_id", "run_id"], "left")
    lits = [F.lit(v).cast("bigint").alias(k) for k, v in args.items()] + \
           [F.lit(v).cast("string").alias(k) for k, v in kwargs.items()]
    return joined.select("task_run_id", *lits, "dag_id", "task_id", "run_id", "run_type", "state", "try_number",
                         F.col("start_date").alias("task_start"), "run_start", "run_end", "logical_date",
                         "data_interval_start", "data_interval_end")


def run_context(runs: DataFrame, dag_id: str, task_id: str) -> dict | None:
    """Context of the first try (smallest task_run_id) of one task; one row to the driver."""
    sel = runs.where((F.col("dag_id") == dag_id) & (F.col("task_id") == task_id))
    packed = F.struct("dag_id", "task_id", "run_id", "run_type", "try_number", "logical_date",
                      "data_interval_start", "data_interval_end", F.col("start_date").alias("task_start"))
    row = sel.agg(F.min_by(packed, "task_run_id").alias("c")).first()
    if row is None or row["c"] is None:
        return None
    return row["c"].asDict()


def stamped_student_averages(habits: DataFrame, runs: DataFrame, dag_id: str = "refresh_reports",
                             task_id: str = "transform_and_load.student_averages") -> DataFrame:
    """Per-student averages stamped with the producing task try's context."""
    ctx = run_context(runs, dag_id, task_id)
    avgs = student_averages(habits)
    if ctx is None:
        return stamp_run(avgs, {}).limit(0)
    return stamp_run(avgs, ctx)


def refresh_run_intervals(runs: DataFrame, dag_suffix: str = "refresh_reports") -> DataFrame:
    sel = runs.where(F.col("dag_id").endswith(dag_suffix) & F.col("run_type").isin("scheduled", "backfill"))
    return sel.groupBy("dag_id", "run_id").agg(F.min("data_interval_start").alias("data_interval_start"),
                                               F.max("data_interval_end").alias("data_interval_end"))


def run_interval_row_counts(runs: DataFrame, habits: DataFrame) -> DataFrame:
    """Student rows whose survey time falls in each refresh run's interval."""
    intervals = refresh_run_intervals(runs)
    return count_in_intervals(habits, "submitted_at", intervals, "data_interval_start", "data_interval_end") \
        .select("dag_id", "run_id", "data_interval_start", "data_interval_end", "rows_in_interval")


def run_wall_times(runs: DataFrame) -> DataFrame:
    """Wall time of every workflow run: first task start to last task end.

    ``last_end`` and ``wall_seconds`` are NULL while any try of the run is
    still running or when no try has started.
    """
    per_run = runs.groupBy("dag_id", "run_id").agg(
        F.first("run_type", ignorenulls=True).alias("_rt"),
        F.countDistinct("task_id").alias("tasks"), F.count(F.lit(1)).alias("tries"),
        F.min("start_date").alias("first_start"),
        F.when(F.bool_or(F.col("state") == "running"), F.lit(None).cast("timestamp"))
         .otherwise(F.max("end_date")).alias("last_end"))
    wall = (F.unix_micros("last_end") - F.unix_micros("first_start")).cast("double") / 1_000_000.0
    return per_run.select("dag_id", "run_id", "tasks", "tries", "first_start", "last_end", wall.alias("wall_seconds"))


def workflow_failure_streaks(runs: DataFrame) -> DataFrame:
    """Unbroken series of failed scheduled and backfill runs of every workflow.

    A run failed if the latest try of any of its tasks did; unfinished runs
    are left out. Failed runs belong together if the same success follows.
    """
    tasks = runs.where(F.col("run_type").isin("scheduled", "backfill")).groupBy(*INSTANCE).agg(
        F.max_by("state", _latest_try_order()).alias("outcome"), F.min("logical_date").alias("date"))
    by_run = tasks.groupBy("dag_id", "run_id").agg(
        F.min("date").alias("date"), F.bool_or(F.col("outcome") == "failed").alias("failed"),
        F.bool_or(F.col("outcome").isin("running", "up_for_retry")).alias("unfinished"))
    finished = by_run.where(F.col("failed") | ~F.col("unfinished"))
    success = F.when(~F.col("failed"), F.struct("date", "run_id"))
    finished = nearest_value(finished, ["dag_id"], ["date", "run_id"], F.to_date("date"), success, "recovery", following=True)
    return finished.where("failed").groupBy("dag_id", "recovery").agg(
        F.min_by("run_id", F.struct("date", "run_id")).alias("first_run_id"), F.min("date").alias("first_failed"),
        F.max("date").alias("last_failed"), F.count(F.lit(1)).alias("failed_runs")).select(
        "dag_id", "first_run_id", "first_failed", "last_failed", "failed_runs", F.col("recovery.date").alias("recovered_on"))


def scheduler_lag_by_dag(runs: DataFrame) -> DataFrame:
    """Delay from a scheduled run's interval end to its first task start, per workflow.

    A daily run becomes due when its data interval ends; the lag is how
    long the scheduler took to start its first task.
    """
    sched = runs.where((F.col("run_type") == "scheduled") & F.col("start_date").isNotNull())
    per_run = sched.groupBy("dag_id", "run_id").agg(F.max("data_interval_end").alias("_due"),
                                                    F.min("start_date").alias("_start"))
    lag = (F.unix_micros("_start") - F.unix_micros("_due")).cast("double") / 1_000_000.0
    return (per_run.withColumn("lag", lag).groupBy("dag_id")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("lag").alias("avg_lag_seconds"),
                 F.max("lag").alias("max_lag_seconds")))


# ------------------------------------------------ jobs over a data folder


def retry_recovery_by_operator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retry_recovery_by_operator(_runs(spark, data_dir))


def host_failure_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_failure_rates(_runs(spark, data_dir))


def run_wall_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_wall_times(_runs(spark, data_dir))


def workflow_failure_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return workflow_failure_streaks(_runs(spark, data_dir))


def scheduler_lag_by_dag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduler_lag_by_dag(_runs(spark, data_dir))

def task_run_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_run_durations(_runs(spark, data_dir))


def task_failure_rate_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_failure_rate_daily(_runs(spark, data_dir))


def latest_task_instance_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_task_instance_state(_runs(spark, data_dir))


def retried_task_instances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retried_task_instances(_runs(spark, data_dir))


def missing_daily_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_daily_runs(_runs(spark, data_dir))


def weekend_runs_by_dag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_runs_by_dag(_runs(spark, data_dir))


def weekend_gate_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_gate_audit(_runs(spark, data_dir))


def task_context_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_context_rows(_runs(spark, data_dir))


def stamp_run_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stamped_student_averages(read_table(spark, data_dir, "student_habits"), _runs(spark, data_dir))


def run_interval_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_interval_row_counts(_runs(spark, data_dir), read_table(spark, data_dir, "student_habits"))


# ------------------------------------------- check SQL (DuckDB dialect)
# UTC wall time of an instant: make_timestamp(epoch_us(ts)); local time in
# India Standard Time adds 330 minutes (the zone has no daylight saving).

TASK_RUN_DURATIONS_CHECK_SQL = """
SELECT dag_id, task_id, count(*) AS tries, avg(d) AS avg_seconds, max(d) AS max_seconds, sum(d) AS total_seconds
FROM (SELECT dag_id, task_id, (epoch_us(end_date) - epoch_us(start_date)) / 1000000.0 AS d
      FROM task_runs WHERE start_date IS NOT NULL AND end_date IS NOT NULL)
GROUP BY dag_id, task_id
"""

TASK_FAILURE_RATE_DAILY_CHECK_SQL = """
SELECT dag_id, CAST(make_timestamp(epoch_us(start_date)) AS DATE) AS day, count(*) AS tries,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state = 'up_for_retry') AS retried,
       count(*) FILTER (WHERE state = 'failed') / count(*) AS failure_share
FROM task_runs WHERE start_date IS NOT NULL GROUP BY 1, 2
"""

LATEST_TASK_INSTANCE_STATE_CHECK_SQL = """
SELECT dag_id, run_id, task_id, try_number, state, start_date, end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY try_number DESC, task_run_id DESC) AS rn
  FROM task_runs) WHERE rn = 1
"""

RETRIED_TASK_INSTANCES_CHECK_SQL = """
WITH f AS (SELECT dag_id, run_id, task_id, state AS final_state FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY try_number DESC, task_run_id DESC) AS rn
  FROM task_runs) WHERE rn = 1),
g AS (SELECT dag_id, run_id, task_id, count(*) AS tries, max(try_number) AS final_try,
             count(DISTINCT try_number) AS nd FROM task_runs GROUP BY 1, 2, 3)
SELECT g.dag_id, g.run_id, g.task_id, g.tries, g.final_try, f.final_state,
       coalesce(f.final_state = 'success', false) AS recovered
FROM g JOIN f USING (dag_id, run_id, task_id) WHERE g.nd >= 2
"""

MISSING_DAILY_RUNS_CHECK_SQL = """
WITH s AS (SELECT dag_id, min(CAST(make_timestamp(epoch_us(logical_date)) AS DATE)) AS first_day
           FROM task_runs WHERE run_type = 'scheduled' GROUP BY dag_id),
cal AS (SELECT dag_id, CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS missing_day FROM s),
filled AS (SELECT DISTINCT dag_id, CAST(make_timestamp(epoch_us(logical_date)) AS DATE) AS missing_day
           FROM task_runs WHERE run_type IN ('scheduled', 'backfill'))
SELECT dag_id, missing_day FROM cal EXCEPT ALL SELECT dag_id, missing_day FROM filled
"""

WEEKEND_RUNS_BY_DAG_CHECK_SQL = """
SELECT dag_id, count(DISTINCT run_id) AS runs,
       count(DISTINCT CASE WHEN isodow(make_timestamp(epoch_us(logical_date)) + INTERVAL 330 MINUTE) >= 6
                           THEN run_id END) AS weekend_runs
FROM task_runs GROUP BY dag_id
"""

WEEKEND_GATE_AUDIT_CHECK_SQL = """
WITH r AS (SELECT dag_id, run_id, min(logical_date) AS ld,
                  bool_or(coalesce(task_id IN ('even_list', 'odd_list') AND state = 'success', false)) AS branch_ran
           FROM task_runs WHERE dag_id LIKE '%weekend_parity' GROUP BY dag_id, run_id)
SELECT dag_id, run_id, CAST(isodow(make_timestamp(epoch_us(ld)) + INTERVAL 330 MINUTE) - 1 AS INTEGER) AS local_weekday,
       isodow(make_timestamp(epoch_us(ld)) + INTERVAL 330 MINUTE) >= 6 AS gate_open, branch_ran,
       (isodow(make_timestamp(epoch_us(ld)) + INTERVAL 330 MINUTE) >= 6) = branch_ran AS consistent
FROM r
"""

TASK_CONTEXT_ROWS_CHECK_SQL = """
WITH r AS (SELECT dag_id, run_id, min(start_date) AS run_start,
                  CASE WHEN bool_or(state = 'running') THEN NULL ELSE max(end_date) END AS run_end
           FROM task_runs WHERE dag_id LIKE '%context_vars' GROUP BY dag_id, run_id)
SELECT t.task_run_id, CAST(101 AS BIGINT) AS arg_1, CAST(100 AS BIGINT) AS arg_2, 'GCP' AS primary_skill,
       'Python' AS secondary_skill, t.dag_id, t.task_id, t.run_id, t.run_type, t.state, t.try_number,
       t.start_date AS task_start, r.run_start, r.run_end, t.logical_date, t.data_interval_start, t.data_interval_end
FROM task_runs t JOIN r USING (dag_id, run_id)
WHERE t.task_id = 'print_context' AND t.dag_id LIKE '%context_vars'
"""

STAMP_RUN_COLUMNS_CHECK_SQL = """
WITH c AS (SELECT * FROM task_runs WHERE dag_id = 'refresh_reports'
             AND task_id = 'transform_and_load.student_averages' ORDER BY task_run_id LIMIT 1),
a AS (SELECT student_id, avg(study_hours_per_day) AS avg_study_hours_per_student,
             avg(attendance_percentage) AS avg_attendance_per_student, avg(sleep_hours) AS avg_sleep_hours_per_student
      FROM student_habits GROUP BY student_id)
SELECT a.*, c.dag_id, c.task_id, c.run_id, c.run_type, c.try_number, c.logical_date, c.data_interval_start,
       c.data_interval_end, c.start_date AS task_start
FROM a, c
"""

RUN_INTERVAL_ROW_COUNTS_CHECK_SQL = """
WITH r AS (SELECT dag_id, run_id, min(data_interval_start) AS data_interval_start,
                  max(data_interval_end) AS data_interval_end
           FROM task_runs WHERE dag_id LIKE '%refresh_reports' AND run_type IN ('scheduled', 'backfill')
           GROUP BY dag_id, run_id)
SELECT r.dag_id, r.run_id, r.data_interval_start, r.data_interval_end,
       (SELECT count(*) FROM student_habits s WHERE s.submitted_at >= r.data_interval_start
          AND s.submitted_at < r.data_interval_end) AS rows_in_interval
FROM r
"""

RUN_WALL_TIMES_CHECK_SQL = """
SELECT dag_id, run_id, count(DISTINCT task_id) AS tasks, count(*) AS tries, min(start_date) AS first_start,
       CASE WHEN bool_or(state = 'running') THEN NULL ELSE max(end_date) END AS last_end,
       (epoch_us(CASE WHEN bool_or(state = 'running') THEN NULL ELSE max(end_date) END) - epoch_us(min(start_date)))
         / 1000000.0 AS wall_seconds
FROM task_runs GROUP BY dag_id, run_id
"""

SCHEDULER_LAG_BY_DAG_CHECK_SQL = """
WITH r AS (SELECT dag_id, run_id, (epoch_us(min(start_date)) - epoch_us(max(data_interval_end))) / 1000000.0 AS lag
           FROM task_runs WHERE run_type = 'scheduled' AND start_date IS NOT NULL GROUP BY dag_id, run_id)
SELECT dag_id, count(*) AS runs, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds FROM r GROUP BY dag_id
"""

RETRY_RECOVERY_BY_OPERATOR_CHECK_SQL = """
WITH i AS (SELECT dag_id, run_id, task_id, min(try_number) AS first_try, max(try_number) AS last_try,
                  arg_max(operator, (try_number, task_run_id)) AS operator,
                  arg_max(state, (try_number, task_run_id)) AS final_state
           FROM task_runs GROUP BY dag_id, run_id, task_id)
SELECT operator, count(*) AS retried_instances, count(*) FILTER (WHERE final_state = 'success') AS recovered,
       count(*) FILTER (WHERE final_state = 'success') / count(*) AS recovery_share
FROM i WHERE first_try < last_try GROUP BY operator
"""

HOST_FAILURE_RATES_CHECK_SQL = """
SELECT hostname, count(*) AS tries, count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state = 'up_for_retry') AS retried,
       (count(*) FILTER (WHERE state = 'failed') + count(*) FILTER (WHERE state = 'up_for_retry')) / count(*) AS failure_share
FROM task_runs WHERE hostname IS NOT NULL GROUP BY hostname
"""

WORKFLOW_FAILURE_STREAKS_CHECK_SQL = """
WITH picked AS (SELECT * FROM task_runs WHERE run_type IN ('scheduled', 'backfill')),
t AS (SELECT dag_id, run_id, state FROM picked
      QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY try_number DESC, task_run_id DESC) = 1),
s AS (SELECT dag_id, run_id, bool_or(state = 'failed') AS failed, bool_or(state IN ('running', 'up_for_retry')) AS unfinished
      FROM t GROUP BY dag_id, run_id),
r AS (SELECT s.*, d.date FROM s JOIN (SELECT dag_id, run_id, min(logical_date) AS date FROM picked GROUP BY dag_id, run_id) d
      USING (dag_id, run_id) WHERE failed OR NOT unfinished),
g AS (SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY dag_id ORDER BY date, run_id) AS streak FROM r)
SELECT f.dag_id, arg_min(f.run_id, (f.date, f.run_id)) AS first_run_id, min(f.date) AS first_failed, max(f.date) AS last_failed,
       count(*) AS failed_runs,
       (SELECT min(n.date) FROM g n WHERE n.dag_id = f.dag_id AND NOT n.failed AND n.streak = f.streak + 1) AS recovered_on
FROM g f WHERE f.failed GROUP BY f.dag_id, f.streak
"""
