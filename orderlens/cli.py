"""Run one job over a folder of tables from the command line.

    spark-submit --py-files orderlens.zip -m orderlens late_report_utc /data/marketplace
    python -m orderlens late_rate_by_state /data/marketplace --output /data/out/late_by_state

Without ``--output`` the first rows are shown; with it the result is written
as Parquet to a folder that must not exist yet, unless ``--overwrite`` is given.
Spark settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the environment, not from this module.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import (
    identity,
    late_deliveries,
    lateness,
    order_quality,
    order_steps,
    prediction,
    protection,
    service_levels,
    status_feed,
    text_quality,
    zones,
)

MODULES = (
    late_deliveries,
    lateness,
    order_quality,
    order_steps,
    text_quality,
    protection,
    zones,
    status_feed,
    identity,
    prediction,
    service_levels,
)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the job modules that take ``(spark, data_dir)`` first."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: Sequence[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="orderlens", description="Run one orderlens job over a folder of tables.")
    parser.add_argument("job", choices=sorted(jobs), metavar="job", help="job name, e.g. late_report_utc")
    parser.add_argument("data_dir", help="folder holding purchase_orders.parquet and the other tables")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--overwrite", action="store_true", help="replace the output folder if it exists")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when no output folder is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlens {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0
