"""Command-line entry points for the lake jobs (``python -m lakecurate ...``).

Each sub-command runs one job against paths given on the command line, for
use with ``spark-submit`` or a scheduler:

    python -m lakecurate etl --csv s3a://landing/clientes --bronze ... --silver ...
    python -m lakecurate quality --silver ... --out ...
    python -m lakecurate land-changes --changes ... --bronze ...
    python -m lakecurate incremental-silver --landing ... --silver ... --checkpoint ... --snapshot ... --gold ...
    python -m lakecurate gold-refresh --snapshot ... --changes ... --gold ...
    python -m lakecurate gold-from-silver --silver ... --gold ...
    python -m lakecurate remove-deleted --snapshot ... --changes ... --silver ... --log ...
    python -m lakecurate role-views --table gold_clientes=... --policy-columns ... --policy-rows ... --out ...
    python -m lakecurate query top_n_most_updated --tables /data/registry --out ...
"""

from __future__ import annotations

import argparse
import datetime as dt

from lakecurate.operators import gold as gold_ops
from lakecurate.plans import changes, gold, jobs, layers, registry
from lakecurate.session import build_session
from lakecurate.sources import csv, jdbc
from lakecurate.sources.parquet import overwrite_table, read_partitioned
from lakecurate.streaming import incremental

QUERY_MODULES = [registry, layers, changes, gold]


def _query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def _date(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakecurate", description=__doc__.split("\n")[0])
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    etl = sub.add_parser("etl", help="CSV exports -> Bronze and Silver, appended by run date")
    etl.add_argument("--csv", required=True)
    etl.add_argument("--bronze", required=True)
    etl.add_argument("--silver", required=True)
    etl.add_argument("--as-of")

    analysis = sub.add_parser("analysis", help="Most updated customers and mean current age of CSV exports")
    analysis.add_argument("--csv", required=True)
    analysis.add_argument("--out", required=True)
    analysis.add_argument("--as-of")
    analysis.add_argument("--n", type=int, default=5)

    quality = sub.add_parser("quality", help="Quality summary of every Silver run, kept at --out")
    quality.add_argument("--silver", required=True)
    quality.add_argument("--out", required=True)
    quality.add_argument("--as-of")
    quality.add_argument("--run-dates", help="comma-separated yyyyMMdd runs to score (default: all)")

    land = sub.add_parser("land-changes", help="Append change events to the Bronze change area")
    land.add_argument("--changes", required=True)
    land.add_argument("--bronze", required=True)

    snap = sub.add_parser("snapshot-load", help="Full load of the source tables into Bronze")
    source = snap.add_mutually_exclusive_group(required=True)
    source.add_argument("--snapshot", help="a full load already stored as Parquet")
    source.add_argument("--jdbc-url", help="read the source tables over JDBC in key ranges")
    snap.add_argument("--tables", default="clientes_pf=cod_cliente,clientes_pj=cod_cliente",
                      help="table=split_column pairs for --jdbc-url")
    snap.add_argument("--partitions", type=int, default=64, help="key ranges per table for --jdbc-url")
    snap.add_argument("--bronze", required=True)

    inc = sub.add_parser("incremental-silver", help="Apply newly landed change files to Silver, then refresh Gold")
    inc.add_argument("--landing", required=True)
    inc.add_argument("--silver", required=True)
    inc.add_argument("--checkpoint", required=True)
    inc.add_argument("--snapshot", required=True)
    inc.add_argument("--gold")
    inc.add_argument("--as-of")
    inc.add_argument("--files-per-batch", type=int)

    refresh = sub.add_parser("gold-refresh", help="Rebuild the Gold view and metrics from the source state")
    refresh.add_argument("--snapshot", required=True)
    refresh.add_argument("--changes", required=True)
    refresh.add_argument("--gold", required=True)
    refresh.add_argument("--as-of")

    views = sub.add_parser("role-views", help="Publish every role's views of stored lake tables")
    views.add_argument("--table", action="append", required=True, help="name=path of a stored table (repeat)")
    views.add_argument("--policy-columns", required=True)
    views.add_argument("--policy-rows", required=True)

    from_silver = sub.add_parser("gold-from-silver", help="Rebuild Gold from the stored Silver runs alone")
    from_silver.add_argument("--silver", required=True)
    from_silver.add_argument("--gold", required=True)
    from_silver.add_argument("--as-of")

    deletes = sub.add_parser("remove-deleted", help="Take customers deleted at the source out of stored Silver")
    for name in ("--snapshot", "--changes", "--silver", "--log"):
        deletes.add_argument(name, required=True)

    query = sub.add_parser("query", help="Run one named query over a folder of input tables")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "etl":
        jobs.etl_job(csv.read_csv_typed(spark, args.csv), args.bronze, args.silver, _date(args.as_of))
    elif args.command == "analysis":
        report = jobs.analysis_report(csv.read_csv_typed(spark, args.csv), _date(args.as_of), args.n)
        overwrite_table(report, args.out)
    elif args.command == "quality":
        runs = args.run_dates.split(",") if args.run_dates else None
        jobs.dq_metrics_sink(jobs.quality_job(spark, args.silver, _date(args.as_of), run_dates=runs), args.out)
    elif args.command == "land-changes":
        jobs.land_changes(spark.read.parquet(args.changes), args.bronze)
    elif args.command == "snapshot-load":
        if args.snapshot:
            full_load = spark.read.parquet(args.snapshot)
        else:
            tables = dict(pair.split("=", 1) for pair in args.tables.split(","))
            full_load = jdbc.read_full_load(spark, args.jdbc_url, tables, args.partitions)
        jobs.snapshot_load_job(full_load, args.bronze)
    elif args.command == "incremental-silver":
        incremental.incremental_silver_job(
            spark,
            args.landing,
            args.silver,
            args.checkpoint,
            spark.read.parquet(args.snapshot),
            gold_root=args.gold,
            as_of=_date(args.as_of),
            files_per_batch=args.files_per_batch,
        )
    elif args.command == "gold-refresh":
        state = gold_ops.curate_state(
            gold_ops.current_state_with_versions(spark.read.parquet(args.snapshot), spark.read.parquet(args.changes))
        )
        root = args.gold.rstrip("/")
        jobs.gold_refresh(state, f"{root}/gold_clientes", f"{root}/gold_clientes_metricas", _date(args.as_of))
    elif args.command == "gold-from-silver":
        root = args.gold.rstrip("/")
        runs = read_partitioned(spark, args.silver)
        jobs.gold_from_silver(runs, f"{root}/gold_clientes", f"{root}/gold_clientes_metricas", _date(args.as_of))
    elif args.command == "remove-deleted":
        jobs.remove_deleted(spark.read.parquet(args.snapshot), spark.read.parquet(args.changes), args.silver, args.log)
    elif args.command == "role-views":
        paths = dict(t.split("=", 1) for t in args.table)
        jobs.publish_role_views(spark, paths, spark.read.parquet(args.policy_columns), args.policy_rows)
    elif args.command == "query":
        overwrite_table(_query(args.name)(spark, args.tables), args.out)
