"""Command line: run one job over a folder of input tables and print or save its rows.

    python -m tictrail player_distance_speed /data/tables
    python -m tictrail session_summary /data/tables --out /data/reports/session_summary
    python -m tictrail --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tictrail import jobs


def available() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
        and name not in {"raw_telemetry", "game_model", "registered_model", "enrolled_model", "survey_model"}
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tictrail", description="Run a telemetry or survey job.")
    parser.add_argument("job", nargs="?", help="job name; --list shows them")
    parser.add_argument("root", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available()))
        return 0
    if args.job not in available() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing input folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tictrail-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
