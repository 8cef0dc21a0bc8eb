"""Run one job over a dataset folder and write its result as Parquet.

    python -m facetable <job> <data_dir> <out_path> [--master local[8]]

<job> is the name of a job function in facetable.plans.datasets, runs, models,
images or facetable.streaming.jobs (for example split_class_counts).
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["facetable.plans.datasets", "facetable.plans.runs", "facetable.plans.models", "facetable.plans.images",
           "facetable.streaming.jobs"]


def find_job(name: str):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main() -> None:
    ap = argparse.ArgumentParser(prog="python -m facetable")
    ap.add_argument("job")
    ap.add_argument("data_dir")
    ap.add_argument("out_path")
    ap.add_argument("--master", default=None, help="Spark master; default: the cluster's or spark-submit's")
    args = ap.parse_args()
    from pyspark.sql import SparkSession

    from facetable.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    find_job(args.job)(spark, args.data_dir).write.mode("overwrite").parquet(args.out_path)


if __name__ == "__main__":
    main()
