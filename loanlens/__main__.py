"""Command line: run one named job over a folder of tables.

    python -m loanlens list
    python -m loanlens run state_scorecard /data/loans --show 20
    python -m loanlens run state_totals /data/loans --out /shared/reports/state_totals
    python -m loanlens run-all /data/loans /shared/reports

The session comes from ``SparkSession.builder.getOrCreate()``, so the
usual ``spark-submit`` options and cluster settings apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loanlens.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    every = sub.add_parser("run-all", help="write every report")
    every.add_argument("data_dir")
    every.add_argument("out_dir", help="new folder; each report goes to <out_dir>/<job>")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            print(name)
        return 0
    if args.command == "run-all":
        spark = SparkSession.builder.appName("loanlens run-all").getOrCreate()
        order = ["clean_loans", "clean_large_loans"] + sorted(n for n in catalog if n not in ("clean_loans", "clean_large_loans"))
        for name in order:
            if name.startswith("streaming_"):
                continue
            catalog[name](spark, args.data_dir).write.mode("errorifexists").parquet(f"{args.out_dir.rstrip('/')}/{name}")
            print(f"wrote {name}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'python -m loanlens list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"loanlens {args.job}").getOrCreate()
    result = catalog[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
