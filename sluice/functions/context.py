"""Run-context (audit) columns added to a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTEXT_FIELDS = (
    ("dag_id", "string"), ("task_id", "string"), ("run_id", "string"),
    ("run_type", "string"), ("try_number", "bigint"), ("logical_date", "timestamp"),
    ("data_interval_start", "timestamp"), ("data_interval_end", "timestamp"),
    ("task_start", "timestamp"),
)


def stamp_run(df: DataFrame, context: dict) -> DataFrame:
    """Add the run context as typed literal columns (missing keys are NULL)."""
    cols = {}
    for name, dtype in CONTEXT_FIELDS:
        cols[name] = F.lit(context.get(name)).cast(dtype)
    return df.withColumns(cols)
