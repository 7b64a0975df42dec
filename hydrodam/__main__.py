"""Command line: run one job over a raw folder and write or show its result.

    spark-submit -m hydrodam top_dams_connectivity --root s3a://bucket/raw --show 5
    python -m hydrodam reach_outlet --root /data/raw --out /data/reports/reach_outlet

The session is taken as configured (spark-submit options or defaults); set
``spark.checkpoint.dir`` to a shared folder for jobs that write data.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from hydrodam.plans import (exploration, flagship, impact, ingest, network, quality, statistics,
                            storage, streams, systems)

MODULES = (flagship, exploration, quality, statistics, network, storage, ingest, streams, impact,
           systems)


def jobs() -> dict:
    """Every public ``(spark, root)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="hydrodam", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet raw datasets")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="an option of the job, such as database=dams or location=hdfs:///dams")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"hydrodam-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root, **dict(x.split("=", 1) for x in args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
