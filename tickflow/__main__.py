"""Run one named query from the command line.

    python -m tickflow QUERY DATA_DIR [--show N] [--out PATH]

QUERY is any query function of :mod:`tickflow.plans` (for example
``symbol_summary`` or ``ohlcv_bars_1m``); DATA_DIR holds the landed tables.
With ``--out`` the result is written as Parquet to a new folder. The master
and all other settings come from ``spark-submit`` or Spark's own defaults.
"""

from __future__ import annotations

import argparse
import sys

from tickflow.plans import analytics, decoding, feed, maintenance, operators, quality, streams, watchlists
from tickflow.session import job_session

PLAN_MODULES = (decoding, feed, watchlists, analytics, quality, maintenance, streams, operators)


def find_query(name: str):
    """The query function called ``name`` in the plan modules."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickflow", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    spark = job_session(f"tickflow {args.query}")
    result = find_query(args.query)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
