"""Command-line interface. Run ``python -m tarmac <command> --help`` for usage."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tarmac.jobs.archiving import archive_responses
from tarmac.jobs.batch_scoring import score_daily_requests
from tarmac.jobs.console import show
from tarmac.jobs.loading import ingest_history, load_distances
from tarmac.jobs.publishing import RequestPublisher
from tarmac.jobs.service import train_and_serve
from tarmac.jobs.training import train_and_report
from tarmac.ml.classifier import DelayClassifier
from tarmac.operators.responses import with_envelope, with_status
from tarmac.operators.search import search_once
from tarmac.plans.catalog import discover_queries
from tarmac.plans.search import FLIGHT_ORDER, FLIGHT_SEARCH, LISTED_COLUMNS
from tarmac.settings import build_session
from tarmac.sources.locations import (
    open_distance_table,
    open_document_store,
    open_keyed_store,
    open_topic,
)
from tarmac.sources.stores import ConsoleSink
from tarmac.sources.text_files import stream_lines
from tarmac.sources.topics import Topic
from tarmac.sources.warehouse import read_table, stream_table
from tarmac.streaming import monitors
from tarmac.streaming.route_totals import start_route_totals
from tarmac.streaming.runner import StreamConfig, await_all
from tarmac.streaming.scorer import start_scorer

_ARGUMENT_HELP = {
    "input": "a raw file or a folder of them",
    "data": "the warehouse folder",
    "table": "the folder of the table to write; for distances also cassandra://KEYSPACE/TABLE",
    "model": "a model folder or a Parquet table of tree nodes; to score, also a folder of MLlib artifacts",
    "output": "the folder for the job's tables",
    "quarantine": "the folder for input that cannot be used",
    "progress": "the folder in which the stream records how far it has come",
    "distances": "a table made by load-distances; by default that of the warehouse",
    "topic": "a folder, or kafka://SERVERS/TOPIC",
    "store": "the keyed store: a folder, or cassandra://KEYSPACE/TABLE",
    "documents": "the document collection: a folder, or mongo://DATABASE/COLLECTION",
    "interval": "keep running with a batch this often, such as '3 seconds'; by default stop when caught up",
    "day": "an ISO date; by default all days",
    "id": "a request id",
    "archive": "the folder of the monthly archive",
    "cutoff": "an ISO date or time, in UTC unless it has an offset",
}


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn raw flight history (JSON Lines, plain or compressed) into a typed table."""
    print(
        f"{ingest_history(spark, args.input, args.table, args.quarantine).count()} records"
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a CSV file of route distances into the distance table."""
    print(
        f"{load_distances(spark, args.input, args.table, args.quarantine).count()} routes"
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the delay classifier on raw flight history and save it, overwriting any existing model."""
    train_and_report(spark, args.input, args.model)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish submitted forms to the request topic."""
    if args.distances:
        distances = open_distance_table(spark, args.distances).read()
        if distances.isEmpty():
            raise SystemExit(
                f"No distances have been loaded into {args.distances}; every route would get 0."
            )
    else:
        distances = read_table(spark, args.data, "route_distances")
    publisher = RequestPublisher(spark, distances, _topic(args), args.output)
    publisher.publish(
        stream_table(spark, args.data, "request_forms"), args.interval
    ).awaitTermination()


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the request topic and write predictions to the console and any configured keyed or document store."""
    sinks = [open_keyed_store(spark, args.store)] if args.store else []
    if args.documents:
        sinks.append(open_document_store(spark, args.documents))
    messages = _topic(args).stream(spark)
    config = StreamConfig(args.progress, args.interval)
    sinks.append(ConsoleSink())
    scorer = start_scorer(
        messages,
        args.model,
        sinks,
        args.quarantine,
        config,
        args.follow_model,
        args.from_newest,
    )
    scorer.awaitTermination()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the streaming monitors: topic health, hourly counts, route board and very-late alerts."""
    messages = _topic(args).stream(spark)
    model = DelayClassifier.load(spark, args.model)

    def get_monitor_args(name: str) -> tuple[str, StreamConfig]:
        return f"{args.output}/{name}", StreamConfig(
            f"{args.progress}/{name}", args.interval
        )

    jobs = [
        monitors.start_topic_health(messages, *get_monitor_args("health")),
        monitors.start_hourly_counts(
            messages, model, *get_monitor_args("hourly_counts")
        ),
        monitors.start_route_board(messages, model, *get_monitor_args("route_board")),
        monitors.start_very_late_alerts(messages, model, *get_monitor_args("alerts")),
    ]
    await_all([job.query for job in jobs])


def route_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update monthly delay totals per route as history files arrive in a directory."""
    lines = stream_lines(spark, args.input)
    config = StreamConfig(args.progress, args.interval)
    show(
        "Totals",
        start_route_totals(lines, args.table, args.quarantine, config).result(),
    )


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the JSON status response for a request."""
    response_df = open_keyed_store(spark, args.store).find(args.id)
    request_df = spark.range(1).select(F.lit(args.id).alias("request_id"))
    print(with_envelope(with_status(request_df, response_df)).first()["envelope"])


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move responses for flights before a cutoff from a store directory to a monthly archive."""
    archive_responses(
        spark, args.store, args.archive, datetime.datetime.fromisoformat(args.cutoff)
    )


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store and batch-score the forms for one day or for all days."""
    forms, distances = (
        read_table(spark, args.data, name)
        for name in ("request_forms", "route_distances")
    )
    show(
        "Predictions",
        score_daily_requests(
            forms,
            distances,
            DelayClassifier.load(spark, args.model),
            args.output,
            args.day,
        ),
    )


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the service end to end once: train, publish, score and respond."""
    tables = (
        read_table(spark, args.data, name)
        for name in ("history_lines", "request_forms", "route_distances")
    )
    show(
        "Answers",
        train_and_serve(*tables, args.output)
        .groupBy("status", "response.prediction")
        .count(),
    )


def search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show one page of the flights that match all the given terms."""
    terms = {term: getattr(args, term) for term in FLIGHT_SEARCH.terms}
    offset = max(args.start, 0)
    flights = read_table(spark, args.data, "flights")
    page, total = search_once(
        flights, terms, FLIGHT_ORDER, offset, offset + FLIGHT_SEARCH.page_size
    )
    show(f"{total} flights", page.select(*LISTED_COLUMNS))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query and show its first rows, or write the full result as Parquet to a new directory."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        show(args.name, result)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(build_session(f"tarmac {args.command}"), args)


def _topic(args: argparse.Namespace) -> Topic:
    return open_topic(
        args.topic, dict(option.split("=", 1) for option in args.topic_option)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tarmac", description="Flight-delay analytics and prediction on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, required: list[str], optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in (*required, *optional):
            subparser.add_argument(
                f"--{argument}",
                required=argument in required,
                help=_ARGUMENT_HELP[argument],
            )
        if "topic" in required:
            help_text = "an option for the Kafka connector; may be repeated"
            subparser.add_argument(
                "--topic-option",
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help=help_text,
            )
        return subparser

    add_command("ingest", ingest, ["input", "table", "quarantine"])
    add_command("load-distances", load, ["input", "table", "quarantine"])
    add_command("train", train, ["input", "model"])
    add_command(
        "publish", publish, ["data", "topic", "output"], ["distances", "interval"]
    )
    score_parser = add_command(
        "score",
        score,
        ["topic", "model", "quarantine", "progress"],
        ["store", "documents", "interval"],
    )
    score_parser.add_argument(
        "--follow-model",
        action="store_true",
        help="move to a newly saved model without a restart",
    )
    score_parser.add_argument(
        "--from-newest",
        action="store_true",
        help="on the first start, skip the messages so far",
    )
    add_command("watch", watch, ["topic", "model", "output", "progress"], ["interval"])
    add_command(
        "route-totals",
        route_totals,
        ["input", "table", "quarantine", "progress"],
        ["interval"],
    )
    add_command("status", status, ["store", "id"])
    add_command("archive", archive, ["store", "archive", "cutoff"])
    add_command("daily", daily, ["data", "model", "output"], ["day"])
    add_command("serve", serve, ["data", "output"])

    search_parser = add_command("search", search, ["data"])
    search_parser.add_argument(
        "--start", type=int, default=0, help="the number of hits to skip"
    )
    for term in FLIGHT_SEARCH.terms:
        search_parser.add_argument(f"--{term.replace('_', '-')}")

    queries = discover_queries()
    query_parser = add_command("query", query, ["data"], ["output"])
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    query_parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(func).splitlines()[0]}"
        for name, func in queries.items()
    )
    return parser
