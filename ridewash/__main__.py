"""Command line: run a job over a folder of trip tables.

    python -m ridewash clean   TABLE_DIR TARGET      write the cleaned table (fails if TARGET exists)
    python -m ridewash export  TABLE_DIR TARGET      write cleaned trips, one folder per start month
    python -m ridewash quarantine TABLE_DIR TARGET   write the rejected trips with their reason
    python -m ridewash load    TABLE_DIR ROOT        load delivered files not yet loaded into ROOT
    python -m ridewash merge   TABLE_DIR ROOT        upsert delivered files not yet merged into ROOT
    python -m ridewash show    JOB TABLE_DIR [N]     print the first N rows of any job in ridewash.plans

Spark settings come from the usual places (spark-submit, spark-defaults.conf).
"""

from __future__ import annotations

import argparse
import importlib

from ridewash.session import build_session

JOB_MODULES = ("cleaning", "audits", "analytics", "directory", "files", "approximate", "network", "models", "planning", "riders")


def find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"ridewash.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ridewash", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["clean", "export", "quarantine", "load", "merge", "show"])
    parser.add_argument("args", nargs="+")
    ns = parser.parse_args(argv)
    spark = build_session()
    if ns.command == "show":
        job, table_dir = ns.args[0], ns.args[1]
        rows = int(ns.args[2]) if len(ns.args) > 2 else 20
        find_job(job)(spark, table_dir).show(rows, truncate=False)
        return
    table_dir, target = ns.args[0], ns.args[1]
    from ridewash.plans import cleaning, files

    if ns.command == "clean":
        cleaning.write_clean_trips(spark, table_dir, target)
    elif ns.command == "export":
        cleaning.export_by_month(cleaning.cleaned_with_month(spark, table_dir), target)
    elif ns.command == "quarantine":
        cleaning.write_quarantine(spark, table_dir, target)
    elif ns.command == "load":
        files.load_trip_files_incrementally(spark, table_dir, target).count()
    elif ns.command == "merge":
        files.merge_files_into_cleaned(spark, table_dir, target).count()


if __name__ == "__main__":
    main()
