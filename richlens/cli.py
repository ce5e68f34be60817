"""Command line: run one job over a tables folder and show or save its result.

    python -m richlens sector_share /data/tables --show 20
    python -m richlens country_summary /data/tables --output /data/out/country_summary
    python -m richlens country_report /data/list_files --csv-files
    python -m richlens sector_share_resume_from_folder /data/out/saved_summaries

Under ``spark-submit`` the session takes the cluster's settings; run alone it
starts a local session.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from richlens.plans import feed, models, people, publication, quality, raw_lines, reports, sketches, text
from richlens.sources.lines import list_tables_from_files
from richlens.streaming import jobs as streaming

MODULES = [people, quality, text, raw_lines, reports, feed, publication, sketches, models]
STREAMING = [name for name in dir(streaming) if name.startswith("stream_")]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the library by name: public functions of (spark, folder of tables, saved reports or list files)."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if code is None or name.startswith("_") or getattr(fn, "__module__", "") != module.__name__:
                continue
            if code.co_varnames[:2] in (("spark", "tables_dir"), ("spark", "saved_dir"), ("spark", "list_dir")):
                found[name] = fn
    for name in STREAMING:
        found[name] = getattr(streaming, name)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="richlens", description="Run a rich-list job over a tables folder.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet, or saved reports for the jobs that restart from a folder")
    parser.add_argument("--csv-files", action="store_true", help="the folder holds the list's CSV files (for jobs over raw list lines)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"richlens-{args.job}").getOrCreate()
    folder = list_tables_from_files(spark, args.tables_dir) if args.csv_files else args.tables_dir
    result = jobs()[args.job](spark, folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
