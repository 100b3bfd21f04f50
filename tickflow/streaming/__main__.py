"""Run the stream job until one of its queries ends.

    spark-submit --packages ... tickflow/streaming/__main__.py ...
    python -m tickflow.streaming \\
        --source kafka --source-option kafka.bootstrap.servers=broker:9092 --source-option subscribe=trades \\
        --warehouse parquet --warehouse-option path=/warehouse/trades \\
        --summary kafka --summary-option kafka.bootstrap.servers=broker:9092 --summary-option topic=summary \\
        --work /shared/trade-stream

Formats and options are those of Spark's data sources. The master and all
other settings come from the cluster. The work folder keeps the checkpoints,
so a job started again with the same folder continues where it stopped.
"""

from __future__ import annotations

import argparse
import sys

from tickflow.session import job_session
from tickflow.sinks.batches import ON_ERROR, append_with_format
from tickflow.sinks.topics import topic_publisher
from tickflow.sources.streams import topic_stream
from tickflow.streaming import jobs


def parser() -> argparse.ArgumentParser:
    found = argparse.ArgumentParser(prog="python -m tickflow.streaming", description=__doc__.splitlines()[0])
    for end, default, what in (
        ("source", "kafka", "the trade topic"),
        ("warehouse", "parquet", "the warehouse table"),
        ("summary", "kafka", "the summary topic"),
    ):
        found.add_argument(f"--{end}", default=default, metavar="FORMAT", help=f"data source of {what}")
        found.add_argument(f"--{end}-option", action="append", default=[], metavar="KEY=VALUE")
    found.add_argument("--work", required=True, help="shared folder for checkpoints")
    found.add_argument("--on-error", choices=ON_ERROR, default="fail", help="what a failed warehouse write does")
    found.add_argument("--console", action="store_true", help="also print trades")
    found.add_argument("--once", action="store_true", help="process what is there, then stop")
    return found


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)

    def options(end: str) -> dict[str, str]:
        return dict(option.split("=", 1) for option in getattr(args, f"{end}_option"))

    spark = job_session("tickflow-stream")
    queries = jobs.stream_job(
        topic_stream(spark, args.source, options("source")),
        append_with_format(args.warehouse, options("warehouse")),
        topic_publisher(args.summary, options("summary")),
        args.work,
        args.on_error,
        args.console,
        {"availableNow": True} if args.once else None,
    )
    if args.once:
        jobs.await_all(queries)
    else:
        jobs.await_any(spark, queries)


if __name__ == "__main__":
    main(sys.argv[1:])
