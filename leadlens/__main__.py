"""Command-line refresh of the stored report snapshot.

Run by a scheduler or by hand, as ``python -m leadlens`` or through
``spark-submit`` with the package shipped in ``--py-files``::

    spark-submit --py-files leadlens.zip leadlens/__main__.py \\
        --base /data/marketing --out /reports/ad_funnel \\
        --month September --year 2026 --first-day 1 --last-day 17

The typed arguments are validated before any work starts (a blank argument,
an unknown month name or an impossible day fails and writes nothing); the
report for that window is computed, stamped with the run time and stored as
the newest snapshot.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from leadlens.config import ReportWindow
from leadlens.plans.refresh import refresh_snapshot
from leadlens.sources.io import load_inputs


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="leadlens", description=__doc__.splitlines()[0])
    parser.add_argument("--base", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder of the stored snapshot")
    parser.add_argument("--month", required=True, help="full month name, any case")
    parser.add_argument("--year", required=True)
    parser.add_argument("--first-day", required=True)
    parser.add_argument("--last-day", required=True)
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    ReportWindow.from_typed(args.month, args.year, args.first_day, args.last_day)
    spark = spark or (SparkSession.builder.appName("leadlens-refresh")
                      .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    stored = refresh_snapshot(load_inputs(spark, args.base), args.out, args.month, args.year,
                              args.first_day, args.last_day, datetime.now(timezone.utc),
                              fmt=args.format)
    print(f"stored {stored.count()} report rows in {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
