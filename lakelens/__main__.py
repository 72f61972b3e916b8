"""Command line for the scheduled lake jobs, for a scheduler or spark-submit:

    python -m lakelens daily-publish --tables DIR --lake ROOT --run-date 2024-08-17
    python -m lakelens backfill --tables DIR --lake ROOT [--start D] [--end D]
    python -m lakelens upsert --tables DIR --store ROOT
    python -m lakelens cutoff-report --tables DIR

The run date is always an argument, never the wall clock, so a rerun or a
catch-up run for an old date computes exactly that date."""

from __future__ import annotations

import argparse
import sys

from lakelens.plans import feed, feed_lake
from lakelens.session import build_session
from lakelens.sources.tables import read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakelens")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-publish", help="land one run date and publish its tables")
    daily.add_argument("--run-date", required=True)
    backfill = sub.add_parser("backfill", help="recompute every landed run date in a range")
    backfill.add_argument("--start")
    backfill.add_argument("--end")
    upsert = sub.add_parser("upsert", help="merge all landed days into the current movie table")
    upsert.add_argument("--store", required=True)
    sub.add_parser("cutoff-report", help="pages kept and stop page per run date")
    for p in (daily, backfill, upsert, sub.choices["cutoff-report"]):
        p.add_argument("--tables", required=True, help="folder with feed_pages.parquet")
        p.add_argument("--feed", default=feed.DEFAULT_FEED)
    for p in (daily, backfill):
        p.add_argument("--lake", required=True, help="root of the raw and usage zones")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"lakelens-{args.command}")
    pages = read_table(spark, args.tables, "feed_pages")
    if args.command == "daily-publish":
        try:
            result = feed_lake.daily_feed_publish(pages, args.lake, args.run_date, args.feed)
        except feed_lake.NoKeptPage as e:
            print(f"nothing published: {e}", file=sys.stderr)
            return 2
    elif args.command == "backfill":
        result = feed_lake.feed_backfill(pages, args.lake, args.start, args.end, args.feed)
    elif args.command == "upsert":
        result = feed_lake.merge_feed_days(feed.feed_raw_ingest(pages, args.feed), args.store)
    else:
        result = feed.feed_page_cutoff_report(pages, args.feed)
    print(*result.columns, sep="\t")
    for row in result.orderBy(*result.columns[:1]).toLocalIterator():
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
