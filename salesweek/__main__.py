"""Command line: run the weekly extract.

    python -m salesweek extract --calendar PATH --product PATH --sales PATH \\
        --store PATH --output PATH [--layout nested|encoded] [--basis calendar|iso] \\
        [--by-key] [--overwrite] [--format parquet|csv] [--strict]

The session comes from ``spark-submit`` (or a local one when run directly).
"""

from __future__ import annotations

import argparse
import sys

from salesweek.plans.extract import run_extract
from salesweek.session import build_session


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="salesweek")
    sub = parser.add_subparsers(dest="command", required=True)
    ext = sub.add_parser("extract", help="write one JSON document per series")
    for name in ("calendar", "product", "sales", "store", "output"):
        ext.add_argument(f"--{name}", required=True)
    ext.add_argument("--layout", choices=("nested", "encoded"), default="nested")
    ext.add_argument("--basis", choices=("calendar", "iso"), default="calendar")
    ext.add_argument("--by-key", action="store_true")
    ext.add_argument("--overwrite", action="store_true")
    ext.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    ext.add_argument("--strict", action="store_true",
                     help="fail on unreadable amounts or units instead of skipping them")
    ext.add_argument("--cluster", action="store_true", help="use terabyte-scale settings")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session("salesweek-extract", cluster=args.cluster)
    run_extract(spark, calendar=args.calendar, product=args.product, sales=args.sales,
                store=args.store, output=args.output, layout=args.layout, basis=args.basis,
                by_key=args.by_key, overwrite=args.overwrite, input_format=args.format,
                strict_measures=args.strict)
    return 0


if __name__ == "__main__":
    sys.exit(main())
