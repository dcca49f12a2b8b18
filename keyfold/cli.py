"""Command-line entry points.

``python -m keyfold.cli value-export --input IN --output OUT`` copies raw
reading files, read with the declared schema, to a Parquet folder.
"""

from __future__ import annotations

import argparse

from keyfold.plans.ingest import export_values
from keyfold.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyfold")
    sub = parser.add_subparsers(dest="command", required=True)
    export = sub.add_parser("value-export", help="copy raw readings unchanged to a Parquet folder")
    export.add_argument("--input", required=True, help="reading files (file or folder)")
    export.add_argument("--output", required=True, help="output folder, which must not exist yet")
    export.add_argument("--master", default=None, help="Spark master, when not set by the launcher")
    args = parser.parse_args(argv)
    spark = build_session("keyfold-value-export", master=args.master)
    export_values(spark, args.input, args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
