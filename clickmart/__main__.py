"""Command line: run one job over a folder of tables.

    python -m clickmart ab_test_readout /data/clickstream --registry /data/experiments.parquet
    python -m clickmart build_realty_dashboard_mart /data/clickstream --out /data/marts/dashboard

The job's result is printed (``--show`` rows) and, with ``--out``, also written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from clickmart.plans import dashboard_jobs, experiment_jobs, planning_jobs, quality_jobs, refresh_jobs, stream_jobs


def jobs() -> dict:
    found = {}
    for module in (experiment_jobs, dashboard_jobs, planning_jobs, quality_jobs, refresh_jobs, stream_jobs):
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "").startswith("clickmart.plans"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base_dir"]:
                    found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="clickmart", description="Run a clickmart job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--registry", help="experiments table to evaluate (ab_test_readout)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"clickmart-{args.job}").getOrCreate()
    kwargs = {"registry": args.registry} if args.registry else {}
    df = registry[args.job](spark, args.tables, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
