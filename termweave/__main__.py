"""Run one job from the command line and write its result as Parquet.

    python -m termweave top_terms --data /data/wiki --out /data/out/labels
    python -m termweave --list

Dump files are indexed, searched and read by their paths; without --out the
first rows are printed:

    python -m termweave index_dump --dump /dumps/wiki.xml --index /data/index
    python -m termweave search_index --index /data/index --keyword spark
    python -m termweave fetch_page --index /data/index --page 12
    python -m termweave load_stage --folder /data/stages/labels

The session takes its master and settings from the environment (for example
``PYSPARK_SUBMIT_ARGS`` or ``spark-defaults.conf``); jobs that keep tables
write them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from termweave.plans import builds, corpus, dump_index, dump_jobs, incremental, sketch_jobs, stage_jobs
from termweave.sources import stages

MODULES = (corpus, dump_jobs, stage_jobs, builds, incremental, sketch_jobs)
PATH_JOBS = (dump_index.index_dump, dump_index.search_index, dump_index.fetch_page, stages.load_stage)


def jobs() -> dict:
    """Every public job (spark, data_dir) -> DataFrame of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="termweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("--data", help="folder holding the input tables")
    for name in ("dump", "index", "keyword", "page", "folder"):
        parser.add_argument(f"--{name}", help="see the jobs that work on paths")
    parser.add_argument("--out", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    by_path = {job.__name__: job for job in PATH_JOBS}
    available = jobs() | by_path
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job in by_path:
        names = list(inspect.signature(by_path[args.job]).parameters)[1:]
        if not all(getattr(args, n) for n in names):
            parser.error("give " + " and ".join(f"--{n}" for n in names))
        spark = SparkSession.builder.appName(f"termweave-{args.job}").getOrCreate()
        result = by_path[args.job](spark, *(getattr(args, n) for n in names))
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(truncate=False)
        return 0
    if args.job not in available or not args.data or not args.out:
        parser.error("give a known job, --data and --out")
    spark = SparkSession.builder.appName(f"termweave-{args.job}").getOrCreate()
    available[args.job](spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
