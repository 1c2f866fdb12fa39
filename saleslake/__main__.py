"""Run one named job over a folder of tables and store its result.

    python -m saleslake <job> <tables_dir> <output_dir> [--format parquet|csv|json]

The result is written with Spark (never collected to the driver).  Jobs that
publish files of their own (snapshots, marts, loads) place them under the
session's ``spark.checkpoint.dir``.  Working copies made there on the way are
removed once the result is written.
"""

from __future__ import annotations

import argparse

from saleslake.operators.ordered import remove_working_copies
from saleslake.plans.registry import QUERIES
from saleslake.session import build_session
from saleslake.sources import csv as csv_io


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="saleslake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(QUERIES))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master; the session default when absent")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = QUERIES[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.options(**csv_io.WRITE_OPTIONS)
    writer.format(args.format).save(args.output_dir)
    remove_working_copies(spark)
    spark.stop()


if __name__ == "__main__":
    main()
