"""Run one report job and write its result.

    python -m pluvio day_hourly --tables /data/rain --as-of "2025-03-30 14:37:30" --out /data/out/day_hourly
    python -m pluvio stream_ingest --tables /data/posts --out /data/rain --follow
    python -m pluvio --list

The job is looked up by name in the report modules (``<name>_job``); extra
``--param key=value`` pairs are passed to it.  The result is written with
Spark's writer in the chosen format (parquet by default, or json/csv/orc).
``stream_ingest`` stores the posts found as Parquet files under ``--tables``
that it has not stored yet; with ``--follow`` it goes on as more arrive.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pluvio.plans import curation, events, fleet, ingest, network, quality, rain, replays, reports
from pluvio.session import build_session, intermediates_removed
from pluvio.streaming import jobs as streams

MODULES = (reports, rain, network, fleet, events, quality, curation, replays, ingest)
STREAM_INGEST = "stream_ingest"


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def _value(key: str, text: str):
    """``span`` is in minutes; other whole numbers become ints (step, n, days_back), and anything else stays text."""
    stripped = text.strip()
    if key == "span":
        return dt.timedelta(minutes=float(stripped))
    return int(stripped) if stripped.lstrip("+-").isdigit() else text


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pluvio", description="Run a pluvio report job.")
    parser.add_argument("job", nargs="?", help="report name, e.g. day_hourly")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    parser.add_argument("--tables", help="folder (or JDBC URL) holding the tables")
    parser.add_argument("--as-of", dest="as_of", help="wall-clock report time, or 'now' / 'now@Zone'")
    parser.add_argument("--param", action="append", default=[], help="extra job parameter key=value")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, orc)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (errorifexists, overwrite, append)")
    parser.add_argument("--follow", action="store_true", help="keep stream_ingest running as posts arrive")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list:
        print("\n".join(sorted([*registry, STREAM_INGEST])))
        return 0
    if not args.job or args.job not in [*registry, STREAM_INGEST] or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out (see --list)")

    kwargs = {key: _value(key, value) for key, value in (p.split("=", 1) for p in args.param)}
    if args.as_of:
        kwargs["as_of"] = args.as_of
    if spark is None:
        spark = build_session(f"pluvio-{args.job}")
    if args.job == STREAM_INGEST:
        queries = streams.ingest_folder(spark, args.tables, args.out, available_now=not args.follow)
        if args.follow:
            spark.streams.awaitAnyTermination()
        for query in queries:
            query.awaitTermination()
        return 0
    with intermediates_removed(spark):
        result = registry[args.job](spark, args.tables, **kwargs)
        result.write.format(args.format).mode(args.mode).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
