"""Command line: run one job over a folder of tables.

    python -m stocksense planning-base --tables DIR --out DIR --run-day 2026-03-15
    python -m stocksense atp --tables DIR --out DIR --run-day 2026-03-16 [--days 14] [--planning-base PATH]
    python -m stocksense streets --tables DIR --out DIR [--mode normal|stretches|types]
    python -m stocksense masters --tables DIR --out DIR
    python -m stocksense order-stream --tables DIR --out DIR (--messages DIR | --kafka SERVERS --topics NAMES) [--once]
    python -m stocksense change-stream --out DIR (--messages DIR | --kafka SERVERS --topics NAMES) [--tables DIR] [--once]
    python -m stocksense query NAME --tables DIR [--show 20]

With --tables, the change stream replicates the tables that job_settings defines there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from stocksense.config import AtpParams, RunContext
from stocksense.functions.dates import utc_now


def _args(argv=None):
    ap = argparse.ArgumentParser(prog="stocksense")
    ap.add_argument("job", choices=["planning-base", "atp", "streets", "masters", "order-stream", "change-stream", "query"])
    ap.add_argument("name", nargs="?")
    ap.add_argument("--tables")
    ap.add_argument("--out")
    ap.add_argument("--run-day", type=dt.date.fromisoformat)
    ap.add_argument("--days", type=int, default=14)
    ap.add_argument("--planning-base")
    ap.add_argument("--mode", default="normal")
    ap.add_argument("--user", default="stocksense")
    ap.add_argument("--master", default=None)
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--messages", help="folder of Parquet files with messages")
    ap.add_argument("--kafka", help="servers to read messages from")
    ap.add_argument("--topics", help="names of the topics, with commas between")
    ap.add_argument("--once", action="store_true", help="stop when all messages so far are applied")
    found = ap.parse_args(argv)
    if not found.tables and found.job != "change-stream":
        ap.error("--tables is needed")
    if found.job.endswith("-stream") and not (found.out and (found.messages or (found.kafka and found.topics))):
        ap.error("a stream needs --out and either --messages or --kafka and --topics")
    return found


def run_stream(spark, a) -> None:
    """Run the order or change stream until it is stopped, or until it has caught up with --once."""
    from stocksense.operators.changes import TARGETS, TOPIC_SCHEMAS, defined_tables
    from stocksense.sources.streams import kafka_stream, message_file_stream
    from stocksense.sources.tables import read_table, table_path
    from stocksense.streaming.changes import ChangeStreamJob
    from stocksense.streaming.orders import LookupCache, OrderStreamJob, table_lookups

    stream = kafka_stream(spark, a.kafka, a.topics) if a.kafka else message_file_stream(spark, a.messages)
    if a.job == "change-stream":
        schemas, targets = defined_tables(read_table(spark, a.tables, "job_settings")) if a.tables else (TOPIC_SCHEMAS, TARGETS)
        job = ChangeStreamJob(a.out, user=a.user, schemas=schemas, targets=targets)
    else:
        lookups = LookupCache(table_lookups(table_path(a.tables, "article_master"), table_path(a.tables, "stores")))
        job = OrderStreamJob(f"{a.out}/reservations", f"{a.out}/positions", f"{a.out}/rejects", lookups, user=a.user)
        job.initialise(spark, read_table(spark, a.tables, "customer_reservations"))
    job.run(stream, f"{a.out}/checkpoint", available_now=a.once).awaitTermination()


def main(argv=None) -> None:
    a = _args(argv)
    from stocksense.session import build_session

    spark = build_session(a.master or "local[*]")
    run = RunContext(clock=utc_now(), user=a.user)
    from stocksense.plans import jobs
    from stocksense.sources.tables import read_table

    if a.job == "planning-base":
        print(jobs.run_planning_base(spark, a.tables, a.out, AtpParams(run_day=a.run_day, days_to_project=a.days), run))
    elif a.job == "atp":
        t = jobs.run_available_to_promise(spark, a.tables, a.out, AtpParams(run_day=a.run_day, days_to_project=a.days),
                                          run, planning_base_path=a.planning_base)
        print(t.version_path(t.latest_version(spark)))
    elif a.job == "streets":
        print(jobs.run_ingest_streets(spark, read_table(spark, a.tables, "street_lines"), a.out, run, mode=a.mode))
    elif a.job == "masters":
        smap = jobs.VersionedTable(os.path.join(a.out, "zip_codes_street_map"), jobs.STREET_MAP_SCHEMA).read(spark)
        print(jobs.run_address_masters(spark, smap, read_table(spark, a.tables, "region_provinces"), a.out, run))
    elif a.job.endswith("-stream"):
        run_stream(spark, a)
    else:
        from stocksense.plans import addresses, atp, changes, reports, reservations, topics

        for m in (atp, reservations, changes, addresses, reports, topics):
            if hasattr(m, a.name):
                getattr(m, a.name)(spark, a.tables).show(a.show, truncate=False)
                break
        else:
            raise SystemExit(f"unknown query {a.name}")
    spark.stop()


if __name__ == "__main__":
    main()
