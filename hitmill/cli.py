"""Command-line interface. Master, memory and other settings come from the Spark configuration."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from hitmill.catalogue import TOPICS, get_named_queries
from hitmill.country.leaders import TOP_HOSTS
from hitmill.operators.countries import COUNTRIES_SCHEMA, Countries, default_countries
from hitmill.plans import host_totals, report
from hitmill.sources.store import TableStore
from hitmill.sources.tables import ACCESS_LOG_SCHEMA, LOG_FEED_SCHEMA, table_path
from hitmill.sources.text_logs import LINE_SCHEMA, read_numbered_log
from hitmill.streaming import alerts, boards, feed, visits
from hitmill.streaming.inbox import read_inbox

STREAMING_JOBS = {
    "country_totals": boards.country_totals,
    "top_hosts": boards.top_host_board,
    "busiest_host_activity": boards.busiest_host_activity,
    "visits": visits.live_visits,
    "rate_alerts": alerts.rate_alerts,
    "error_retries": alerts.error_retries,
    "load_requests": feed.load_requests,
    "window_traffic": feed.window_traffic,
}

# Input schemas of the jobs that need columns beyond the raw line and so cannot read text logs.
STREAM_SCHEMAS = {
    "error_retries": ACCESS_LOG_SCHEMA,
    "load_requests": LOG_FEED_SCHEMA,
    "window_traffic": LOG_FEED_SCHEMA,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hitmill", description="Web access-log analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report_parser = add_command("report", _run_report)
    report_parser.add_argument(
        "--out", required=True, help="folder for the report's tables"
    )
    report_parser.add_argument(
        "-k", type=int, default=TOP_HOSTS, help="top hosts per country"
    )
    report_parser.add_argument(
        "--format", choices=report.FILE_FORMATS, default="parquet"
    )

    archive_parser = add_command("archive", _run_archive)
    archive_parser.add_argument(
        "--data", required=True, help="new folder for the input tables"
    )

    totals_parser = add_command("totals", _totals)
    totals_parser.add_argument("--out", required=True, help="folder for the totals")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--out", help="folder for the result; without it, some rows are shown"
    )
    query_parser.add_argument(
        "--key-file", type=Path, help="file with the secret key for pseudonyms"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which files arrive"
    )
    stream_parser.add_argument("--format", choices=("text", "parquet"), default="text")
    stream_parser.add_argument(
        "--out", required=True, help="folder for the job's tables and state"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )

    add_command("list", _list_queries)

    for subparser in (report_parser, archive_parser, totals_parser):
        subparser.add_argument(
            "logs", nargs="+", help="plain or gzip files, folders or patterns"
        )
    for subparser in (report_parser, archive_parser, stream_parser):
        subparser.add_argument(
            "--countries",
            help="Parquet or CSV table; by default Germany, Canada and Singapore",
        )
    return parser


def _run_report(options: argparse.Namespace) -> None:
    """Generate the country report from log files."""
    spark = _get_spark_session()
    countries = _load_countries(spark, options.countries)
    store = report.country_report(
        spark, options.logs, countries, options.out, options.k, options.format
    )
    report.summarize_report(store).orderBy("requests", ascending=False).show(
        truncate=False
    )
    for table in sorted(store.layouts):
        print(table, *store.folders(table))


def _run_archive(options: argparse.Namespace) -> None:
    """Convert log files into the input tables for the named queries."""
    spark = _get_spark_session()
    read_numbered_log(spark, options.logs).write.parquet(
        table_path(options.data, "access_log")
    )
    _load_countries(spark, options.countries).table.write.parquet(
        table_path(options.data, "countries")
    )


def _totals(options: argparse.Namespace) -> None:
    """Incrementally load new log files into the stored per-host totals."""
    store = TableStore(_get_spark_session(), options.out)
    print(f"New files: {host_totals.add_new_log_files(options.logs, store)}")
    store.read(host_totals.HOST_TOTALS).orderBy("requests", ascending=False).show(
        truncate=False
    )


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on the input tables."""
    query = get_named_queries()[options.name]
    if options.key_file:
        if "key" not in inspect.signature(query).parameters:
            raise SystemExit(f"{options.name} takes no key")
        query = partial(query, key=options.key_file.read_bytes())
    if "out_dir" in inspect.signature(query).parameters:
        query(_get_spark_session(), options.data, options.out).show(truncate=False)
    elif options.out:
        query(_get_spark_session(), options.data).write.parquet(options.out)
    else:
        query(_get_spark_session(), options.data).show(truncate=False)


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job to update its tables from new files in the inbox directory."""
    build_job = STREAMING_JOBS[options.name]
    schema = STREAM_SCHEMAS.get(options.name, LINE_SCHEMA)
    if options.format == "text" and schema != LINE_SCHEMA:
        raise SystemExit(
            f"{options.name} needs --format parquet, with the columns {schema}"
        )
    spark = _get_spark_session()
    inputs = [read_inbox(spark, options.inbox, schema, options.format)]
    if "countries" in inspect.signature(build_job).parameters:
        inputs.append(_load_countries(spark, options.countries))
    if options.every:
        build_job(*inputs).start(
            options.out, processingTime=options.every
        ).awaitTermination()
    else:
        build_job(*inputs).catch_up(options.out).show(truncate=False)


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for topic in TOPICS:
        print(topic)
        for name, query in get_named_queries(topic).items():
            print(f"  {name:28} {query.__doc__}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _load_countries(spark: SparkSession, path: str | None) -> Countries:
    if path is None:
        return default_countries(spark)
    reader = spark.read.schema(COUNTRIES_SCHEMA)
    if path.endswith(".csv"):
        return Countries(reader.csv(path, header=True, mode="FAILFAST"))
    return Countries(reader.parquet(path))
