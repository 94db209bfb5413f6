"""Run one job from the command line.

    python -m sluice plans.reports.top_3_salary_job /data/landing --out /data/out/top3

The first argument names a job ``<module>.<function>`` under ``sluice``
that takes ``(spark, data_dir)``; the result is written as Parquet to
``--out`` (which must not exist yet) or, without it, its first rows are
printed.
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. plans.reports.top_3_salary_job")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet here (must not exist)")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--input-bytes", type=int, help="size partitions for an input of this many bytes")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"sluice.{module}"), name)
    spark = build_session(args.master, input_bytes=args.input_bytes)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
