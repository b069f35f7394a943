"""Run one job over a folder of tables and print or save its result.

Usage::

    python -m reelhouse JOB TABLES_DIR [--out PATH] [--show N] [--title TITLE] [--query TEXT]
        [--genre NAME] [--item-id ID] [--run-dir FOLDER]

A job takes those of the last five options that concern it.

The session must name a shared folder in ``spark.checkpoint.dir`` for jobs
that checkpoint or write tables, for example with
``spark-submit --conf spark.checkpoint.dir=hdfs:///shared/reelhouse``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reelhouse import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


OPTIONS = {
    "title": "catalog title to start from",
    "query": "regular expression to search titles for",
    "genre": "genre to list",
    "item_id": "catalog id of the item to show",
    "run_dir": "folder of the run: a stopped run there continues, a stored index there is used",
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse", description="Run a catalog job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    for name, meaning in OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=meaning)
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    given = {name: value for name in OPTIONS if (value := getattr(args, name)) is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"reelhouse-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
