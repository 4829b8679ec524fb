"""Command line: run a warehouse refresh or any query job on a Spark cluster.

    python -m emporium refresh <csv_dir> <warehouse_root>
    python -m emporium query <name> <source_dir> [<output_dir>]
    python -m emporium list

On a cluster, submit ``emporium/__main__.py`` with ``spark-submit`` and the
same arguments, shipping the package with ``--py-files``.

``refresh`` loads the nine CSV exports, runs the raw gate, builds and tests
the marts and commits them, printing the stored tables.  ``query`` runs one
job from :mod:`emporium.plans.jobs` over a folder of raw Parquet tables and
either shows the result or writes it as Parquet.  The Spark session comes
from the environment (``spark-submit`` settings or ``SPARK_*`` variables).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from emporium.plans import jobs, refresh


def query_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "all_relations"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="emporium", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("refresh", help="CSV exports to tested, committed marts")
    run.add_argument("csv_dir")
    run.add_argument("warehouse_root")
    one = commands.add_parser("query", help="run one query job")
    one.add_argument("name", choices=query_names())
    one.add_argument("source_dir")
    one.add_argument("output_dir", nargs="?")
    commands.add_parser("list", help="list the query jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0
    spark = SparkSession.builder.appName(f"emporium-{args.command}").getOrCreate()
    if args.command == "refresh":
        try:
            refresh.warehouse_refresh(spark, args.csv_dir, args.warehouse_root).show(truncate=False)
        except refresh.StageFailed as failure:
            print(failure, file=sys.stderr)
            return 1
        return 0
    result = getattr(jobs, args.name)(spark, args.source_dir)
    if args.output_dir:
        result.write.mode("overwrite").parquet(args.output_dir)
        result = spark.read.parquet(args.output_dir)
    else:
        for row in result.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).toLocalIterator():
            print(row[0])
    if "passed" in result.columns and not result.where("NOT passed").isEmpty():
        print(f"{args.name}: some checks failed", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
