"""Command-line interface with one subcommand per job. Each exits with 1 if the job's data checks failed."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trefoil import schemas
from trefoil.jobs import loads, models
from trefoil.jobs.answering import answer_from_ratings
from trefoil.jobs.dashboard import build_page, publish_page
from trefoil.jobs.history import Backfill, CurrentRatings
from trefoil.jobs.ingest import ingest
from trefoil.jobs.refresh import STAGES, Refresh
from trefoil.jobs.restore import restore
from trefoil.operators.dashboard import FACETS, Selection
from trefoil.operators.enrich import Run
from trefoil.retrieval.encoders import get_configured_encoder
from trefoil.retrieval.generators import configured_generator
from trefoil.retrieval.index import SearchIndex
from trefoil.rules import DEFAULT_RULES, ScoringRules
from trefoil.session import build_session
from trefoil.sources.extracts import read_ratings_json
from trefoil.sources.scratch import scratch_scope
from trefoil.sources.tables import BYTES_PER_TRIGGER
from trefoil.sources.warehouse import Relation, Warehouse
from trefoil.streaming import ratings as rating_streams
from trefoil.streaming.arrivals import CsvIngestionStream
from trefoil.streaming.chat import ChatAnswers, LiveChat

Command = Callable[[SparkSession, argparse.Namespace], int | None]

UPDATE_STREAMS = {
    "scored-updates": rating_streams.ScoredUpdates,
    "latest-ratings": rating_streams.LatestRatings,
    "industry-summary": rating_streams.LiveIndustrySummary,
    "daily-risk-counts": rating_streams.DailyRiskCounts,
    "downgrade-alerts": rating_streams.DowngradeAlerts,
}


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich a folder of CSV files and write the day's snapshot."""
    print(
        json.dumps(
            ingest(spark, args.source, args.target, Run.at(args.run_time), args.rules),
            indent=2,
        )
    )


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the daily refresh from a folder of CSV files to checked marts."""
    warehouse = Warehouse(spark, args.target, args.prefix)
    job = Refresh(
        args.source,
        warehouse,
        Run.at(args.run_time),
        args.rules,
        retry_delay_seconds=args.retry_delay,
    )
    job.execute(args.until)
    return int(args.until == STAGES[-1] and not job.passed)


def run_restore(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring the extract, source table and marts back from the newest intact dated JSON array snapshot."""
    result = restore(args.snapshots, Warehouse(spark, args.target, args.prefix))
    print(json.dumps(result._asdict(), default=str))
    return int(result.day is None)


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a raw table with a folder of JSON from another system. Load `ratings` to feed the models."""
    warehouse = Warehouse(spark, args.target, args.prefix)
    table = Relation("raw", args.table)
    schema = (
        schemas.ENRICHED_RATINGS if table == models.SOURCE else schemas.PLAIN_EXTRACT
    )
    if args.detect_schema:
        loads.load_with_inferred_schema(warehouse, args.source, table)
    elif args.arrays:
        loads.load_arrays(warehouse, args.source, table, schema)
    else:
        loads.load_overwrite(warehouse, args.source, table, schema)


def run_build_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the staging view and both marts from the source table, without ingesting."""
    models.build_models(Warehouse(spark, args.target, args.prefix))


def run_check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the declared checks on the built models."""
    outcome = models.check_models(
        Warehouse(spark, args.target, args.prefix), f"{args.target}/reports/check.json"
    )
    outcome.report.show(truncate=False)
    return int(not outcome.passed)


def run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the dashboard's facets, panels, scatter points and detail rows from an extract."""
    active_selection = Selection(args.industry, args.risk, args.grade)
    selections = (
        spark.read.parquet(args.selections)
        if args.selections
        else active_selection.as_table(spark)
    )
    publish_page(
        build_page(spark, args.extract, selections, active_selection), args.target
    )


def run_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the search index from an extract unless a finished one exists, or rebuild or update it."""
    index = SearchIndex(spark, args.index, get_configured_encoder(spark))
    if args.sync:
        index.sync(read_ratings_json(spark, args.extract))
    else:
        print(
            index.open_or_build(
                lambda: read_ratings_json(spark, args.extract), args.rebuild
            ).action
        )


def run_ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer questions from the search index, building it from an extract first if there is none."""
    if args.questions:
        questions = spark.read.parquet(args.questions)
    else:
        questions = spark.createDataFrame(
            list(enumerate(args.question, 1)), "question_id long, question string"
        )
    load_ratings = partial(read_ratings_json, spark, args.extract)
    encoder = get_configured_encoder(spark)
    generator = configured_generator(spark)
    answers = answer_from_ratings(
        load_ratings,
        questions,
        args.index,
        encoder,
        generator,
        args.threads,
        args.approximate,
    )
    _write_or_show(
        answers if args.output else answers.select("question", "answer", "error"),
        args.output,
    )


def run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a Parquet dataset of updates into the current ratings table."""
    current_ratings = CurrentRatings(spark, args.target)
    if args.start_from:
        current_ratings.load(
            spark.read.schema(schemas.RAW_RATINGS).parquet(args.start_from)
        )
    current_ratings.merge(
        spark.read.schema(schemas.RATING_UPDATES).parquet(args.updates)
    )


def run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write month-end snapshots from a Parquet dataset of updates."""
    updates = spark.read.schema(schemas.RATING_UPDATES).parquet(args.updates)
    Backfill.of(updates, args.target, args.rules).write(args.only)


def run_follow_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from a folder in which Parquet files of updates arrive."""
    updates = _read_source_stream(spark, args, schemas.RATING_UPDATES)
    UPDATE_STREAMS[args.table](spark, args.target, args.rules).start(
        updates, args.interval
    ).awaitTermination()


def run_follow_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each CSV file that arrives in a folder exactly once."""
    job = CsvIngestionStream(spark, args.source, args.target)
    job.start(job.new_files(), args.interval).awaitTermination()


def run_follow_questions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the questions that arrive in a folder of Parquet files, and log the answers under the target."""
    generator = configured_generator(spark)
    if args.index:
        job = LiveChat(
            SearchIndex(spark, args.index, get_configured_encoder(spark)),
            args.target,
            generator,
            args.threads,
        )
    else:
        chunks = spark.read.parquet(args.chunks)
        if "version" in chunks.columns:
            raise ValueError(
                f"{args.chunks} holds the versions of a search index; pass it as --index"
            )
        job = ChatAnswers(spark, args.target, chunks, generator, args.threads)
    job.start(
        _read_source_stream(spark, args, schemas.CHAT_QUESTIONS), args.interval
    ).awaitTermination()


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, such as models.industry_summary, on a folder of input tables."""
    _write_or_show(args.name(spark, args.tables), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="trefoil", description="ESG ratings analytics on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path in path_options:
            subparser.add_argument(f"--{path}", required=True, metavar="PATH")
        return subparser

    ingest_parser = add_command("ingest", run_ingest, "source", "target")
    refresh_parser = add_command("refresh", run_refresh, "source", "target")
    refresh_parser.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    refresh_parser.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed stage is retried",
    )
    for subparser in (ingest_parser, refresh_parser):
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="ISO time of the run; default: now, UTC",
        )

    load_parser = add_command("load", run_load, "source", "target")
    load_parser.add_argument("--table", default=loads.LOADED_EXTRACT.name)
    format_group = load_parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--detect-schema",
        action="store_true",
        help="take columns and types from the lines",
    )
    format_group.add_argument(
        "--arrays",
        action="store_true",
        help="each file is one JSON array, not one object per line",
    )
    build_models_parser = add_command("build-models", run_build_models, "target")
    check_parser = add_command("check", run_check, "target")
    restore_parser = add_command("restore", run_restore, "snapshots", "target")
    for subparser in (
        refresh_parser,
        load_parser,
        build_models_parser,
        check_parser,
        restore_parser,
    ):
        subparser.add_argument(
            "--prefix",
            default=Warehouse.prefix,
            help="start of the catalog's schema names",
        )

    dashboard_parser = add_command("dashboard", run_dashboard, "extract", "target")
    dashboard_parser.add_argument(
        "--selections", metavar="PATH", help="Parquet dataset of saved selections"
    )
    for facet in FACETS:
        dashboard_parser.add_argument(
            f"--{facet}", help="filter of the chosen selection"
        )

    index_mode_group = add_command(
        "index", run_index, "extract", "index"
    ).add_mutually_exclusive_group()
    index_mode_group.add_argument("--rebuild", action="store_true")
    index_mode_group.add_argument(
        "--sync", action="store_true", help="update the index, embedding only new texts"
    )

    ask_parser = add_command("ask", run_ask, "extract", "index")
    ask_parser.add_argument(
        "--approximate",
        action="store_true",
        help="search by cells; for large tables of questions",
    )
    question_group = ask_parser.add_mutually_exclusive_group(required=True)
    question_group.add_argument("--question", action="append")
    question_group.add_argument(
        "--questions",
        metavar="PATH",
        help="Parquet dataset with question_id and question",
    )

    merge_parser = add_command("merge", run_merge, "updates", "target")
    merge_parser.add_argument(
        "--start-from",
        metavar="PATH",
        help="Parquet dataset of raw ratings to load first",
    )
    backfill_parser = add_command("backfill", run_backfill, "updates", "target")
    backfill_parser.add_argument(
        "--only", type=date.fromisoformat, action="append", help="a month end to redo"
    )

    follow_updates_parser = add_command(
        "follow-updates", run_follow_updates, "source", "target"
    )
    follow_updates_parser.add_argument("table", choices=UPDATE_STREAMS)
    follow_deliveries_parser = add_command(
        "follow-deliveries", run_follow_deliveries, "source", "target"
    )
    follow_questions_parser = add_command(
        "follow-questions", run_follow_questions, "source", "target"
    )
    corpus_group = follow_questions_parser.add_mutually_exclusive_group(required=True)
    corpus_group.add_argument(
        "--index",
        metavar="PATH",
        help="a search index, whose encoder embeds the typed questions",
    )
    corpus_group.add_argument(
        "--chunks",
        metavar="PATH",
        help="Parquet dataset of chunks, for embedded questions",
    )
    for subparser in (ask_parser, follow_questions_parser):
        subparser.add_argument(
            "--threads", type=int, default=1, help="model calls under way per task"
        )
    for subparser in (follow_updates_parser, follow_questions_parser):
        subparser.add_argument(
            "--batch-bytes",
            type=int,
            default=BYTES_PER_TRIGGER,
            help="most input of one batch",
        )
    for subparser in (
        follow_updates_parser,
        follow_deliveries_parser,
        follow_questions_parser,
    ):
        subparser.add_argument(
            "--interval", help="such as '1 minute'; default: stop once caught up"
        )
    for subparser in (
        ingest_parser,
        refresh_parser,
        backfill_parser,
        follow_updates_parser,
    ):
        subparser.add_argument(
            "--rules",
            type=_load_scoring_rules,
            default=DEFAULT_RULES,
            help="JSON file of scoring rules",
        )

    query_parser = add_command("query", run_query, "tables")
    query_parser.add_argument("name", type=_resolve_query)
    for subparser in (ask_parser, query_parser):
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="new Parquet dataset; default: show the first rows",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    with scratch_scope():
        return args.run(spark, args) or 0


def _load_scoring_rules(path: str) -> ScoringRules:
    try:
        return ScoringRules(**json.loads(Path(path).read_text()))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"trefoil.plans.{module_name}"), function_name)
    except (AttributeError, ImportError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"no query {name!r}; write it as in models.industry_summary"
        ) from error


def _read_source_stream(
    spark: SparkSession, args: argparse.Namespace, schema: StructType
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", args.batch_bytes)
        .parquet(args.source)
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)
