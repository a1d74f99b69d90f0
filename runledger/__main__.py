"""Command line: run a report over a folder of tables, or sync runs into a store.

    python -m runledger report daily_breakdown --data DIR [--show 20]
    python -m runledger sync --runs RUNS_PATH --store STORE_DIR --start 2025-06-01 --end 2025-06-29
    python -m runledger refresh --runs RUNS_PATH --store STORE_DIR
    python -m runledger stream-ingest --landing DIR --store STORE_DIR/evaluations --checkpoint DIR
    python -m runledger audit --data DIR --findings FINDINGS_DIR [--month YYYY-MM]

A failed sync or refresh exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    spark = (
        SparkSession.builder.appName("runledger")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _report_names() -> list[str]:
    from runledger import jobs

    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    from runledger import config

    p = argparse.ArgumentParser(prog="runledger")
    sub = p.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("report", help="run a read-only job over a folder of tables")
    r.add_argument("name", choices=_report_names())
    r.add_argument("--data", required=True)
    r.add_argument("--show", type=int, default=20)
    for option, text in (("start_date", "first day"), ("end_date", "last day (default: today)"),
                         ("ticket_type", "one ticket type, or All"), ("month", "YYYY-MM")):
        r.add_argument(f"--{option.replace('_', '-')}", help=f"{text}, for reports that take it")
    for cmd in ("sync", "refresh", "incremental"):
        s = sub.add_parser(cmd)
        s.add_argument("--runs", required=True, help="Parquet runs (or JSON lines with --json)")
        s.add_argument("--json", action="store_true")
        s.add_argument("--store", required=True, help="folder holding evaluations/ and latest_experiments/")
        s.add_argument("--project", default=config.PROJECT)
        s.add_argument("--now", default=None)
        s.add_argument("--today", default=None, help="last day to load (default: the current UTC day)")
        if cmd == "sync":
            s.add_argument("--start", required=True)
            s.add_argument("--end", required=True)
            s.add_argument("--mode", choices=("upsert", "append"), default="upsert")
    au = sub.add_parser("audit", help="gap audit of the target dates; saves findings")
    au.add_argument("--data", required=True, help="folder of tables (runs, evaluations, ...)")
    au.add_argument("--findings", required=True, help="findings table (date-partitioned)")
    au.add_argument("--month", default=None, help="YYYY-MM (default: the current month)")
    si = sub.add_parser("stream-ingest", help="ingest run files as they land, each run once")
    si.add_argument("--landing", required=True, help="folder where run files (Parquet) land")
    si.add_argument("--store", required=True, help="evaluations table (date-partitioned)")
    si.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    si.add_argument("--project", default=config.PROJECT)
    si.add_argument("--continuous", action="store_true", help="keep running instead of one pass")
    args = p.parse_args(argv)
    spark = _session()
    if args.cmd == "audit":
        from runledger.plans.audit import gap_audit
        from runledger.sources.tables import TableSet

        t = TableSet(spark, args.data)
        result = gap_audit(
            spark, t.runs(), t.evaluations(), t.ticket_evaluations(), t.target_dates(),
            args.findings, args.month, analysis_time=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        )
        print(f"findings written: {result.findings_written}")
        for title, df in (("per date", result.per_date.orderBy("date")),
                          ("store coverage", result.coverage.orderBy("store")),
                          ("recommendation", result.recommendation),
                          ("sample runs", result.samples.orderBy("date", "position"))):
            print(title)
            df.show(max(df.count(), 1), truncate=False)
        return 0
    if args.cmd == "stream-ingest":
        from runledger.streaming.jobs import start_stream_ingest

        query = start_stream_ingest(
            spark, args.landing, args.store, args.checkpoint, args.project,
            available_now=not args.continuous,
        )
        query.awaitTermination()
        return 0 if query.exception() is None else 1
    if args.cmd == "report":
        from runledger import jobs

        job = getattr(jobs, args.name)
        given = {k: getattr(args, k) for k in ("start_date", "end_date", "ticket_type", "month")}
        given = {k: v for k, v in given.items() if v is not None}
        unknown = set(given) - set(inspect.signature(job).parameters)
        if unknown:
            p.error(f"{args.name} takes no {', '.join(sorted(unknown))}")
        job(spark, args.data, **given).show(args.show, truncate=False)
        return 0
    from runledger.plans import sync
    from runledger.sources.tables import read_runs

    paths = sync.StorePaths(f"{args.store}/evaluations", f"{args.store}/latest_experiments")
    now = args.now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    try:
        runs = read_runs(spark, args.runs, "json" if args.json else "parquet")
        if args.cmd == "sync":
            rep = sync.sync_runs(spark, runs, paths, args.start, args.end, now, args.mode, args.project)
            print(f"evaluations written: {rep.evaluations_written}; experiments written: "
                  f"{rep.experiments_written}; undated runs skipped: {rep.undated_runs}")
        elif args.cmd == "incremental":
            rep = sync.sync_incremental(spark, runs, paths, args.today, now, project=args.project)
            print(f"loaded {rep.start_date}..{rep.end_date}: {rep.evaluations_written} evaluations")
        else:
            rep = sync.refresh_rolling(spark, runs, paths, args.today, now, project=args.project)
            print(f"evaluations written: {rep.sync.evaluations_written}")
            for name, n in rep.row_counts:
                print(f"{name}: {n} rows")
            print("recent dates:", ", ".join(str(d) for d, _ in rep.recent_dates))
    except Exception as exc:
        print(f"runledger {args.cmd} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
