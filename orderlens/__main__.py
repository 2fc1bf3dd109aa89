"""Command line: run a job over a folder of order tables.

    python -m orderlens jobs
    python -m orderlens run clean_orders --tables /data/orders --out /data/clean_orders
    python -m orderlens train --tables /data/orders --out /data/model [--export /data/orders.csv] [--database retail]
    python -m orderlens score --tables /data/orders --bundle /data/model/bundle --out /data/scores

``run`` writes the job's result as Parquet to ``--out`` (replacing it).
The session comes from ``spark-submit`` or, when run directly, a local one.
"""

from __future__ import annotations

import argparse
import sys

from orderlens.plans import jobs
from orderlens.session import build_session

JOB_PREFIX = "run_"


def available_jobs() -> dict:
    return {
        name[len(JOB_PREFIX):]: fn
        for name, fn in vars(jobs).items()
        if name.startswith(JOB_PREFIX) and callable(fn)
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs that `run` accepts")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    train = sub.add_parser("train", help="train, compare and save the sales model")
    train.add_argument("--tables", required=True)
    train.add_argument("--out", required=True)
    train.add_argument("--export", help="order export to train on, generated when absent (default: the feed of --tables)")
    train.add_argument("--database", help="catalog database whose order table is replaced")
    train.add_argument("--jdbc-url", help="external database whose order table is replaced")
    score = sub.add_parser("score", help="score the folder's prediction requests")
    score.add_argument("--tables", required=True)
    score.add_argument("--bundle", required=True)
    score.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(sorted(available_jobs())))
        return 0

    spark = build_session("orderlens")
    if args.command == "run":
        registry = available_jobs()
        if args.job not in registry:
            parser.error(f"unknown job {args.job!r}; see `python -m orderlens jobs`")
        registry[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "train":
        from orderlens.plans.training import train_sales_model
        from orderlens.sources.exports import load_or_generate_orders
        from orderlens.sources.tables import read_order_feed, read_product_catalog, read_region_factors

        if args.export:
            catalog, factors = read_product_catalog(spark, args.tables), read_region_factors(spark, args.tables)
            orders = load_or_generate_orders(
                spark, args.export, catalog, factors, quarantine_path=f"{args.out.rstrip('/')}/quarantine"
            )
        else:
            orders = read_order_feed(spark, args.tables)
        result = train_sales_model(orders, args.out, database=args.database, jdbc_url=args.jdbc_url)
        for row in result.metrics.collect():
            print(f"{row['model']}: rmse {row['rmse']}, mae {row['mae']}, r2 {row['r2']}"
                  + (" (selected)" if row["selected"] else ""))
    elif args.command == "score":
        from orderlens.operators.scoring import score_requests
        from orderlens.sources.bundle import require_bundle
        from orderlens.sources.tables import read_score_requests

        bundle = require_bundle(spark, args.bundle)
        score_requests(read_score_requests(spark, args.tables), bundle).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
