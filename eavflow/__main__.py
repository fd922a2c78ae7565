"""Command line: ``spark-submit --py-files eavflow.zip eavflow/__main__.py <command> --sources DIR --lake DIR``.

Commands
  run       one migration run; with --start/--end it reloads that period first
  reload    purge and reload a period (--scope period|history), or a range month by month (--monthly)
  resume    finish incremental loads that stopped partway
  dedupe    rewrite the facts with exact repeats collapsed
  refresh   upsert the stock dimension from the current source stocks
  upsert    merge the current instrument_daily stock rows into the facts
  compact   merge small month segments of the facts (only the months of --start/--end if given)

The lake folder must be shared by the Spark driver and every executor. On first use its target
tables start as those in --target (read in place), or empty without it. Counts are printed as
JSON.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from eavflow.plans import jobs
from eavflow.plans.target import open_migration
from eavflow.spec import Period


def main(argv: list[str] | None = None) -> dict:
    p = argparse.ArgumentParser(prog="eavflow", description=__doc__.splitlines()[0])
    p.add_argument("command", choices=["run", "reload", "resume", "dedupe", "refresh", "upsert", "compact"])
    p.add_argument("--sources", required=True, help="folder of source tables, one Parquet per table")
    p.add_argument("--lake", required=True, help="shared folder holding the target tables")
    p.add_argument("--target", help="folder of target tables to start from on first use")
    p.add_argument("--start")
    p.add_argument("--end")
    p.add_argument("--scope", choices=["period", "history"], default="period")
    p.add_argument("--monthly", action="store_true", help="reload the range one calendar month at a time")
    a = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"eavflow-{a.command}").getOrCreate()
    m = open_migration(spark, a.sources, a.lake, a.target)
    period = Period(a.start, a.end) if (a.start or a.end) else None
    if a.command == "run":
        out = jobs.run_migration(m, period)
    elif a.command == "reload":
        if period is None:
            p.error("reload needs --start and --end")
        out = (jobs.reload_range(m, period, a.scope) if a.monthly else jobs.reload_period(m, period, a.scope))
    elif a.command == "resume":
        out = [r.__dict__ for r in jobs.resume_loads(m)]
    elif a.command == "dedupe":
        out = {"fact": jobs.dedupe_facts(m)}
    elif a.command == "compact":
        out = {"fact": jobs.compact_facts(m, period)}
    elif a.command == "refresh":
        out = jobs.refresh_dimension(m)
    else:
        out = {"fact": jobs.upsert_facts(m)}
    print(json.dumps(out))
    return out


if __name__ == "__main__":
    main()
