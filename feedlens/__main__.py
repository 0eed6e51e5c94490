"""Command line for schedulers: ``python -m feedlens <job> ...`` (or the same
arguments after ``spark-submit feedlens/__main__.py``).

Jobs:
    report NAME --tables DIR --out PATH      one report over stored feeds, written as Parquet
    all-reports --tables DIR --out DIR       the ten daily reports, each stored as a table
    clean-landed --landing DIR --out DIR     clean all landed topic files into three tables
    quarantine --landing DIR --table DIR [--checkpoint DIR]
                                             set aside malformed landed lines (incremental
                                             when a checkpoint is given)
    load-landed --landing DIR --feed F --table DIR --checkpoint DIR
                                             append files landed since the last run
    ingest --format FMT [--records PATH] [--option KEY=VALUE ...] --feed F --table DIR
           --checkpoint DIR [--clean] [--until-done]
                                             append a decoded stream to its table
"""

from __future__ import annotations

import argparse
import sys

from feedlens.plans import feed_jobs, jobs
from feedlens.session import build_session
from feedlens.sources import landed
from feedlens.sources.tables import read_table, write_table
from feedlens.streaming import ingest
from feedlens.streaming.landed_load import load_landed_files, start_landed_quarantine
from feedlens.streaming.sinks import run_to_end


def _reports() -> list[str]:
    return sorted(name[len("run_"):] for name in dir(feed_jobs) if name.startswith("run_"))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs_ = parser.add_subparsers(dest="job", required=True)
    one = jobs_.add_parser("report")
    one.add_argument("name", choices=_reports())
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    every = jobs_.add_parser("all-reports")
    every.add_argument("--tables", required=True)
    every.add_argument("--out", required=True)
    clean = jobs_.add_parser("clean-landed")
    clean.add_argument("--landing", required=True)
    clean.add_argument("--out", required=True)
    bad = jobs_.add_parser("quarantine")
    bad.add_argument("--landing", required=True)
    bad.add_argument("--table", required=True)
    bad.add_argument("--checkpoint", default=None)
    load = jobs_.add_parser("load-landed")
    load.add_argument("--landing", required=True)
    load.add_argument("--feed", choices=["pin", "geo", "user"], required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--checkpoint", required=True)
    load.add_argument("--max-files-per-batch", type=int, default=None)
    stream = jobs_.add_parser("ingest")
    stream.add_argument("--records", default=None, help="source path (file-based sources)")
    stream.add_argument("--format", default="parquet")
    stream.add_argument("--option", action="append", default=[], help="source option key=value")
    stream.add_argument("--feed", choices=["pin", "geo", "user"], required=True)
    stream.add_argument("--table", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--stream", default=None,
                        help="end of the stream or topic name (default: -FEED)")
    stream.add_argument("--clean", action="store_true")
    stream.add_argument("--until-done", action="store_true",
                        help="process what is available, then stop")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"feedlens-{args.job}")
    if args.job == "report":
        result = getattr(feed_jobs, f"run_{args.name}")(spark, args.tables)
        write_table(result, args.out)
        print(f"{args.name}: {spark.read.parquet(args.out).count()} rows written to {args.out}")
    elif args.job == "all-reports":
        jobs.all_reports(read_table(spark, args.tables, "pin_feed"),
                         read_table(spark, args.tables, "geo_feed"),
                         read_table(spark, args.tables, "user_feed"), args.out).show(truncate=False)
    elif args.job == "clean-landed":
        landed.clean_landed_feeds(spark, args.landing, args.out).show(truncate=False)
    elif args.job == "quarantine":
        if args.checkpoint:
            run_to_end(start_landed_quarantine(spark, args.landing, args.table, args.checkpoint))
        else:
            landed.quarantine_landed(spark, args.landing, args.table)
        print(f"{spark.read.parquet(args.table).count()} malformed lines in {args.table}")
    elif args.job == "load-landed":
        batches = load_landed_files(spark, args.landing, args.feed, args.table, args.checkpoint,
                                    args.max_files_per_batch)
        print(f"{args.feed}: {batches} micro-batches committed to {args.table}")
    elif args.job == "ingest":
        options = dict(item.split("=", 1) for item in args.option)
        records = ingest.read_records(spark, args.format, args.records, options)
        query = ingest.start_ingest(records, args.feed, args.table, args.checkpoint,
                                    clean=args.clean, available_now=args.until_done,
                                    stream=args.stream)
        run_to_end(query)
    return 0


if __name__ == "__main__":
    sys.exit(main())
