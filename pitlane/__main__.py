"""Command-line entry for the jobs: ``python -m pitlane <command> ...`` or through
``spark-submit``.

Commands:

* ``standardize ARCHIVE OUT``                build canonical tables and quarantines
* ``load-files FOLDER OUT``                   load a folder of raw timing files
* ``race-report ARCHIVE OUT [--circuit C] [--race-no N]``  write the six race report tables
* ``report NAME ARCHIVE OUT [--written]``     write any report over the whole archive as Parquet

With ``--written``, ``ARCHIVE`` holds canonical tables that ``standardize`` or ``load-files`` wrote.

``ARCHIVE`` is a folder holding the loaded tables (``lap_rows.parquet`` and so on). The
session is taken from ``spark-submit`` when present; set ``spark.checkpoint.dir`` to a
shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("pitlane")
    if "--master" not in sys.argv:
        builder = builder.config("spark.sql.session.timeZone", "UTC")
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitlane", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("standardize")
    p.add_argument("archive")
    p.add_argument("out")
    p = sub.add_parser("load-files")
    p.add_argument("folder")
    p.add_argument("out")
    p = sub.add_parser("race-report")
    p.add_argument("archive")
    p.add_argument("out")
    p.add_argument("--circuit")
    p.add_argument("--race-no", type=int)
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("archive")
    p.add_argument("out")
    p.add_argument("--written", action="store_true")
    args = parser.parse_args(argv)

    spark = _session()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    from pitlane.plans import ingest, jobs, reports
    from pitlane.plans.archive import CanonicalArchive

    if args.command == "standardize":
        jobs.standardize_archive_to(spark, args.archive, args.out).show(truncate=False)
    elif args.command == "load-files":
        ingest.load_timing_folder(spark, args.folder, args.out).show(truncate=False)
    elif args.command == "race-report":
        jobs.race_report_to(spark, args.archive, args.out, args.circuit, args.race_no).show(truncate=False)
    else:
        build = getattr(reports, args.name, None)
        if build is None:
            parser.error(f"unknown report {args.name}")
        archive = CanonicalArchive(spark, args.archive) if args.written else args.archive
        build(spark, archive).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
