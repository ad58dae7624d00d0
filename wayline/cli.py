"""Command line: ``python -m wayline <job> ...`` (or through ``spark-submit``).

Jobs:

* ``activity``: vehicle activity report from feed files and a catalog;
* ``status-bits`` / ``alarm-bits``: bit histogram reports from feed files;
* ``word-count``: word count report from text files or the notes table.

Text feeds are read from ``--feed`` (a folder searched recursively), limited
to files whose base name matches ``--name`` when given. With
``--format parquet`` the inputs are the landed Parquet tables instead.
Missing arguments end the program with a usage message and status 2.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wayline.plans import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wayline", description="Vehicle telemetry report jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)
    with_catalog = {
        "activity": "distinct vehicles and records per day, slot and type",
        "quarantine": "tables of the feed and catalog lines that the other jobs leave out",
    }
    for job, text in with_catalog.items():
        a = sub.add_parser(job, help=text)
        a.add_argument("--feed", required=True, help="feed folder (text) or telemetry_feed table (parquet)")
        a.add_argument("--name", help="base-name glob of the feed files to read, e.g. 410000.data")
        a.add_argument("--catalog", required=True, help="catalog text file(s) or vehicle_catalog table")
        a.add_argument("--out", required=True, help="output folder; its contents are replaced")
        a.add_argument("--format", choices=["text", "parquet"], default="text")
    for job in ("status-bits", "alarm-bits"):
        b = sub.add_parser(job, help=f"{job.split('-')[0]} word bit histogram")
        b.add_argument("--feed", required=True)
        b.add_argument("--name")
        b.add_argument("--out", required=True)
        b.add_argument("--format", choices=["text", "parquet"], default="text")
    w = sub.add_parser("word-count", help="occurrences of each whitespace-separated word")
    w.add_argument("--input", required=True, nargs="+", help="text files, or the dispatch_notes table")
    w.add_argument("--out", required=True)
    w.add_argument("--format", choices=["text", "parquet"], default="text")
    return p


def _feed(spark: SparkSession, args: argparse.Namespace):
    if args.format == "parquet":
        return spark.read.parquet(args.feed)
    return jobs.feed_from_text(spark, args.feed, args.name, numbered=args.job == "quarantine")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"wayline-{args.job}").getOrCreate()
    if args.job in ("activity", "quarantine"):
        feed = _feed(spark, args)
        catalog = (
            spark.read.parquet(args.catalog)
            if args.format == "parquet"
            else jobs.catalog_from_text(spark, args.catalog)
        )
        run = jobs.run_vehicle_activity if args.job == "activity" else jobs.run_quarantine
        run(feed, catalog, args.out)
    elif args.job in ("status-bits", "alarm-bits"):
        jobs.run_bit_histogram(_feed(spark, args), args.out, args.job.split("-")[0])
    else:
        notes = (
            spark.read.parquet(*args.input)
            if args.format == "parquet"
            else jobs.notes_from_text(spark, args.input)
        )
        jobs.run_word_count(notes, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
