"""The command line for corpora. Master, memory and the like come from Spark's own configuration."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hitmill.llm import queries
from hitmill.llm.fixity import audit_replica
from hitmill.sources.scratch import scratch_scope

JOBS = (
    queries.quality_rule_verdicts,
    queries.quality_scores,
    queries.language_predictions,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.formatted_chats,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, and write its result as Parquet or show some of its rows."""
    inputs = vars(_build_parser().parse_args(arguments))
    job, out = inputs.pop("job"), inputs.pop("out")
    spark = SparkSession.builder.getOrCreate()
    with scratch_scope(spark):
        result = job(spark, **inputs)
        if out:
            result.write.parquet(out)
        else:
            result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hitmill.llm", description="Prepare a training corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(job, summary):
        subparser = commands.add_parser(job.__name__, help=summary, description=summary)
        subparser.add_argument(
            "--out", help="new folder for the result; else some rows are shown"
        )
        subparser.set_defaults(job=job)
        return subparser

    for job in JOBS:
        on_tables = command(job, job.__doc__.splitlines()[0])
        on_tables.add_argument(
            "--data", dest="data_dir", required=True, help="folder of tables"
        )

    auditing = command(
        audit_replica, "Where a replica of web archives differs from the original."
    )
    auditing.add_argument("primary", help="folder of the original WARC files")
    auditing.add_argument("replica", help="folder of their copies")
    return parser
