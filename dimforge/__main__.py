"""Command line: list the queries, run one over a folder of Parquet tables, or keep a warehouse of CSV files.

    python -m dimforge list
    python -m dimforge run current_projection /data/tables --show 20
    python -m dimforge run merge_history /data/tables --out /data/out/history
    python -m dimforge load /data/intake /data/warehouse
    python -m dimforge strategy /data/warehouse patient_history merge
"""

from __future__ import annotations

import argparse

from dimforge.catalog import QUERIES
from dimforge.plans.control import MART_TABLES, STRATEGIES
from dimforge.plans.csv_intake import load_csv_folder
from dimforge.plans.jobs import Warehouse, set_strategy
from dimforge.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dimforge")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("tables", help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result to this Parquet folder instead")
    load = sub.add_parser("load", help="load a folder of CSV files into a lasting warehouse")
    load.add_argument("files", help="folder holding headed CSV files")
    load.add_argument("warehouse", help="folder of the warehouse, created by the first load")
    strategy = sub.add_parser("strategy", help="set how later loads of a warehouse treat one of its marts")
    strategy.add_argument("warehouse", help="folder of the warehouse")
    strategy.add_argument("table", choices=MART_TABLES)
    strategy.add_argument("strategy", choices=STRATEGIES)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    spark = local_session()
    if args.command == "load":
        ingested, loaded = load_csv_folder(spark, args.files, args.warehouse)
        print(f"{ingested.read} rows read, {ingested.inserted} accepted, {ingested.rejected} rejected")
        for table, rows in loaded.rows_after.items():
            print(f"{table}: {rows} rows, net change {loaded.net_change(table):+d}")
        return
    if args.command == "strategy":
        set_strategy(Warehouse(spark, args.warehouse), args.table, args.strategy)
        return
    df = QUERIES[args.name](spark, args.tables)
    if args.out:
        df.write.mode("error").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
