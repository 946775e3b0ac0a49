"""Build, update, stream and query a graph of companies, acquisitions and employments."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.analysis import (
    careers,
    estimates,
    network,
    nodes,
    ownership,
    questions,
    workforce,
)
from firmlink.analysis.name_graph import write_name_graph
from firmlink.analysis.quality import build_quality_report
from firmlink.functions.dates import resolve_utc_now
from firmlink.graph import Graph, StoredGraph
from firmlink.learning import duplicates, headcount, occupations
from firmlink.loading import batch, edges
from firmlink.loading.export import export_json
from firmlink.loading.publish import publish_files
from firmlink.model import STANDARD_TOPICS, Entity, InputError
from firmlink.plans.catalog import JOBS
from firmlink.sources import files, messages
from firmlink.sources.store import BUCKET_ROWS, Store
from firmlink.streaming.loaders import graph_loader, node_loader
from firmlink.tables import REJECTS

QUESTIONS = {
    "related": questions.related_companies,
    "acquirer": questions.acquirer_of,
    "ex-employees": questions.ex_employees_at,
    "employees": questions.current_employees,
}

REPORTS: dict[str, Callable[[Graph], DataFrame]] = {
    "current_rosters": workforce.current_rosters,
    "company_profiles": workforce.company_profiles,
    "ex_employees_at_acquirer": workforce.ex_employees_at_acquirer,
    "acquisition_chains": ownership.acquisition_chains,
    "ultimate_parents": ownership.ultimate_parents,
    "corporate_families": ownership.corporate_families,
    "acquisition_cycles": ownership.acquisition_cycles,
    "group_workforce": ownership.group_workforce,
    "merged_employers": ownership.merged_employers,
    "career_moves": lambda graph: careers.career_moves(graph.stints),
    "employment_spells": lambda graph: careers.employment_spells(
        graph.stints, graph.today
    ),
    "concurrent_jobs": lambda graph: careers.concurrent_jobs(graph.stints, graph.today),
    "colleague_counts": lambda graph: careers.colleague_counts(
        graph.stints, graph.today
    ),
    "staff_timeline": lambda graph: careers.staff_timeline(graph.stints, graph.today),
    "degree_distribution": network.degree_distribution,
    "talent_flows": network.talent_flows,
    "shared_people_pairs": network.shared_people_pairs,
    "employer_rank": network.employer_rank,
    "connection_paths": network.connection_paths,
    "graph_components": network.graph_components,
    "company_communities": network.labour_markets,
    "approx_related_counts": estimates.related_counts,
    "approx_tenure_quantiles": lambda graph: estimates.estimate_tenure_quantiles(
        graph.stints, graph.today
    ),
    "impute_headcount": headcount.impute_headcount,
    "resolve_duplicate_companies": duplicates.resolve_companies,
    "cluster_job_titles": lambda graph: occupations.cluster_titles(graph.stints),
}


def build(spark: SparkSession, args: Namespace) -> None:
    """Write a new graph from JSON-array files."""
    batches = _read_batches(spark, args)
    job_history = not args.latest_only
    _print_load_summary(
        batch.build_graph(
            spark, args.graph, *batches, args.now, job_history, args.open_properties
        )
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Apply a further load of JSON-array files to a graph."""
    batches = _read_batches(spark, args)
    _print_load_summary(
        batch.update_graph(spark, args.graph, *batches, args.now, args.open_properties)
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Add the held edges whose company has arrived."""
    edges.replay_held_edges(StoredGraph(spark, args.graph).store, args.now)


def advance(spark: SparkSession, args: Namespace) -> None:
    """Turn the jobs whose end date has passed into former employments."""
    edges.advance_day(StoredGraph(spark, args.graph).store, args.now)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite each table as one Parquet folder, and print the folders that are no longer used."""
    store = StoredGraph(spark, args.graph).store
    store.compact(args.bucket_rows)
    print(*store.unused_paths(), sep="\n")


def export(spark: SparkSession, args: Namespace) -> None:
    """Write every node and edge as JSON lines."""
    export_json(StoredGraph(spark, args.graph), args.out)


def name_graph(spark: SparkSession, args: Namespace) -> None:
    """Write the graph of display names and its adjacency list."""
    write_name_graph(spark, args.out, *_read_batches(spark, args))


def check_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Say of each file whether it can be loaded."""
    return files.validate_files(files.read_files(spark, args.files, args.topic)).drop(
        "payload"
    )


def check_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the records of a load that break each quality rule."""
    return build_quality_report(
        *batch.read_batches(spark, *_read_batches(spark, args)).values()
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send each file as one message, and write a report on all of them."""
    delivered = files.read_files(spark, args.files, args.topic)
    report = publish_files(
        delivered, _create_transport(spark, args, [args.topic]), args.out, args.now
    )
    report.groupBy("status").count().show()


def read_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a topic from an offset on, as typed records."""
    log = _create_transport(spark, args, [args.topic]).read(args.from_offset)
    return messages.read_topic(log, args.topic, args.from_offset)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Apply the waiting messages to a graph and stop, or keep following them."""
    mapping = STANDARD_TOPICS.only(*args.topics)
    loader = node_loader if args.nodes_only else graph_loader
    consumer = loader(Store(spark, args.graph), mapping, args.now)
    consumer = replace(consumer, compact_every=args.compact_every)
    transport = _create_transport(spark, args, mapping.topics)
    source = (
        transport.stream_from_latest(args.checkpoint)
        if args.latest
        else transport.stream()
    )
    consumer.start(source, args.checkpoint, args.follow).awaitTermination()


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a question about one company."""
    company = args.name if args.id is None else args.id
    question = questions.create_question(spark, company, args.former, args.partial)
    return QUESTIONS[args.question](StoredGraph(spark, args.graph), question).drop(
        "question_id"
    )


def find(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the nodes of any label: all, those with a property value, or those recently changed."""
    found = StoredGraph(spark, args.graph).nodes
    if args.property:
        found = nodes.filter_by_property(found, *args.property)
    if args.minutes is not None:
        found = nodes.filter_recent_nodes(
            found, resolve_utc_now(args.now), args.minutes
        )
    return found


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analysis on a stored graph."""
    return REPORTS[args.report](StoredGraph(spark, args.graph))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on the views nodes, edges, organizations, persons, stints, deals and others."""
    StoredGraph(spark, args.graph).register_views()
    return spark.sql(args.statement)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made job on a folder of Parquet input tables."""
    return JOBS[args.job](spark, args.data)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Rows are shown, or with --out written in full as Parquet."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("firmlink").getOrCreate()
    try:
        result = args.command(spark, args)
    except (InputError, FileExistsError, AnalysisException) as error:
        print(f"firmlink: {error}", file=sys.stderr)
        return 1
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(args.rows, truncate=80)
    return 0


def _print_load_summary(graph: StoredGraph) -> None:
    store = graph.store
    rejected = (
        store.read(REJECTS)
        .where(F.col("seq.load_no") == store.properties["loads"])
        .count()
    )
    print(
        f"{store.folder} is at version {store.version}; {rejected} record(s) were rejected"
    )


def _read_batches(spark: SparkSession, args: Namespace) -> list[batch.Batch | None]:
    def as_batch(path: str | None, entity: Entity) -> batch.Batch | None:
        if path and path.endswith(".parquet"):
            return spark.read.parquet(path)
        if path and path.endswith(".jsonl"):
            keep_all = getattr(args, "open_properties", False)
            return files.read_json_lines(
                spark, path, replace(entity, open_properties=keep_all)
            )
        return path

    paths = (args.companies, args.acquisitions, args.employments)
    return list(map(as_batch, paths, STANDARD_TOPICS))


def _create_transport(
    spark: SparkSession, args: Namespace, topics: list[str]
) -> messages.Transport:
    if args.kafka:
        return messages.KafkaTopics(
            spark, args.kafka, topics, dict(args.option), args.partitions
        )
    return messages.MessageLog(spark, args.log)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="firmlink", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, *option_groups: Callable) -> ArgumentParser:
        name = function.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        options.set_defaults(command=function)
        for add_options in option_groups:
            add_options(options)
        return options

    every_input = _inputs("companies", "acquisitions", "employments")
    command(build, _graph, _inputs("companies"), _open_properties, _clock).add_argument(
        "--latest-only", action="store_true", help="keep only each person's last record"
    )
    command(update, _graph, _inputs(), _open_properties, _clock)
    command(replay, _graph, _clock)
    command(advance, _graph, _clock)
    command(compact, _graph).add_argument(
        "--bucket-rows", type=int, default=BUCKET_ROWS
    )
    command(export, _graph, _new_folder)
    command(name_graph, every_input, _new_folder)
    command(check_files, _files, _topic, _rows)
    command(check_records, every_input, _rows)
    command(publish, _files, _topic, _messages, _new_folder, _clock)
    command(read_topic, _topic, _messages, _rows).add_argument(
        "--from-offset", type=int, default=0
    )
    command(stream, _graph, _messages, _clock, _stream_options)
    command(ask, _graph, _question, _rows)
    command(find, _graph, _node_filters, _clock, _rows)
    command(report, _graph, _rows).add_argument("report", choices=REPORTS)
    command(sql, _graph, _rows).add_argument("statement")
    command(run, _job, _rows)
    return parser


def _graph(options: ArgumentParser) -> None:
    options.add_argument("--graph", required=True, help="the graph's folder")


def _inputs(*required: str) -> Callable[[ArgumentParser], None]:
    def add(options: ArgumentParser) -> None:
        for name in ("companies", "acquisitions", "employments"):
            options.add_argument(
                f"--{name}",
                required=name in required,
                help="JSON arrays, or by its ending .jsonl, or .parquet with a seq column",
            )

    return add


def _open_properties(options: ArgumentParser) -> None:
    options.add_argument(
        "--open-properties", action="store_true", help="keep undeclared fields"
    )


def _clock(options: ArgumentParser) -> None:
    options.add_argument(
        "--now", type=datetime.fromisoformat, help="ISO time; default: now"
    )


def _files(options: ArgumentParser) -> None:
    options.add_argument("--files", required=True, help="file, folder or glob")


def _topic(options: ArgumentParser) -> None:
    options.add_argument("--topic", required=True, choices=STANDARD_TOPICS.topics)


def _messages(options: ArgumentParser) -> None:
    either = options.add_mutually_exclusive_group(required=True)
    either.add_argument("--log", help="a folder of messages as Parquet")
    either.add_argument("--kafka", help="bootstrap servers")
    options.add_argument(
        "--partitions", type=int, default=1, help="of each Kafka topic"
    )
    options.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="for the Kafka connector, such as maxOffsetsPerTrigger",
    )


def _new_folder(options: ArgumentParser) -> None:
    options.add_argument("--out", required=True, help="a new folder")


def _rows(options: ArgumentParser) -> None:
    options.add_argument("--out", help="a new folder for the whole result, as Parquet")
    options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --out"
    )


def _stream_options(options: ArgumentParser) -> None:
    topics = STANDARD_TOPICS.topics
    options.add_argument(
        "--checkpoint", required=True, help="the folder that records progress"
    )
    options.add_argument("--topics", nargs="+", choices=topics, default=topics)
    options.add_argument("--nodes-only", action="store_true", help="derive no edges")
    options.add_argument(
        "--follow", action="store_true", help="wait for further messages"
    )
    options.add_argument(
        "--latest", action="store_true", help="skip all before the first start"
    )
    options.add_argument(
        "--compact-every", type=int, metavar="BATCHES", help="default: never"
    )


def _question(options: ArgumentParser) -> None:
    options.add_argument("question", choices=QUESTIONS)
    company = options.add_mutually_exclusive_group(required=True)
    company.add_argument("--id", type=int)
    company.add_argument("--name")
    options.add_argument(
        "--former", help="for ex-employees, the name of the former employer"
    )
    options.add_argument(
        "--partial", action="store_true", help="the names are fragments"
    )


def _node_filters(options: ArgumentParser) -> None:
    options.add_argument("--property", nargs=2, metavar=("NAME", "VALUE"))
    options.add_argument(
        "--minutes", type=int, help="changed at most so many minutes ago"
    )


def _job(options: ArgumentParser) -> None:
    options.add_argument("job", choices=sorted(JOBS))
    options.add_argument("--data", required=True, help="the folder of input tables")
