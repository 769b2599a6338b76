"""Command-line interface with one subcommand per job, plus ``query`` for the built-in analyses."""

import json
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from loyalens.functions.times import end_of_day
from loyalens.jobs import (
    answer,
    backfill,
    etl,
    experiment,
    explain,
    ingest,
    late_facts,
    monitor,
    score,
    sql_layer,
    stages,
    train,
)
from loyalens.ml.training import DEFAULT_SETTINGS, Hyperparameters
from loyalens.operators.gate import QualityGateError
from loyalens.plans import model_store_path
from loyalens.plans.catalog import discover_analyses
from loyalens.runtime import session_settings
from loyalens.schemas import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    EVENTS,
    EXPERIMENTS,
    LANDING_LINES,
    MODELING_TABLE,
    PREDICTIONS,
    REQUESTS,
    TRANSACTIONS,
)
from loyalens.sources.csv_files import SPLIT_CONF_KEY
from loyalens.sources.files import MissingInputError
from loyalens.sources.tables import (
    csv_parquet_cache,
    read_table,
    stream_table,
    write_parquet,
)
from loyalens.streaming import facts, results, scoring

STREAMS = ("scores", "events", "features", "experiments", "predictions", "drift")

_TRAINING_FLAGS = (
    "trees",
    "forest_depth",
    "forest_rows",
    "kmeans_starts",
    "max_categories",
)
_FOLDER_HELP = "folder that holds the tables as Parquet or CSV"
_TABLE_HELP = "Parquet path, path ending in .csv, or table:<catalog name>"

Handler = Callable[[SparkSession, Namespace], dict[str, Any] | None]


def _handle_etl(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """Clean and validate the raw tables, and publish the feature mart."""
    return etl.run_etl(
        spark, args.input, args.output, args.as_of, quarantine=not args.strict
    )


def _build_settings(args: Namespace) -> Hyperparameters:
    return Hyperparameters(
        **{setting: getattr(args, setting) for setting in _TRAINING_FLAGS}
    )


def _handle_train(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """Compare churn and revenue models, save the best ones and segment the customers."""
    return train.run_training(spark, args.input, args.output, _build_settings(args))


def _handle_experiment(spark: SparkSession, args: Namespace) -> None:
    """Analyse every A/B test and recommend whether to roll it out."""
    experiment.run_experiments(spark, args.input, args.output)


def _handle_explain(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """Compute feature importance for the churn and revenue models."""
    return explain.run_explanation(
        spark, args.input, args.models, args.output, args.sample_size or None
    )


def _handle_monitor(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """Report missing-value rates, drift and business metrics."""
    return monitor.run_monitoring(spark, args.input, args.output, args.current)


def _handle_run(spark: SparkSession, args: Namespace) -> None:
    """Run etl, train, experiment, explain and monitor, skipping those whose output is up to date."""
    selected = stages.LIGHT_RUN if args.light else stages.FULL_RUN
    stages.run_stages(
        spark,
        args.input,
        args.output,
        selected,
        as_of=args.as_of,
        settings=_build_settings(args),
        stop_after=args.stop_after,
    )
    stages.run_summary(spark, args.output).orderBy("stage_no").show()


def _handle_backfill(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """Backfill point-in-time features for past dates."""
    built_dates = backfill.run_backfill(
        spark, args.input, args.output, args.dates, replace=args.replace
    )
    return {"built": [day.isoformat() for day in built_dates]}


def _handle_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming customer records, ingest late-arriving facts and refresh the published features."""
    landing_df = read_table(spark, args.input, LANDING_LINES)
    ingest.init_customer_table(read_table(spark, args.input, CUSTOMERS), args.output)
    ingest.upsert_customers(landing_df, args.output)
    late_facts.apply_deliveries(landing_df, args.input, args.output, args.as_of)


def _handle_score(spark: SparkSession, args: Namespace) -> None:
    """Score every customer from the raw tables and append the run to the predictions table."""
    score.score_raw_tables(
        spark, args.input, args.models, args.output, args.run_id, args.as_of
    )


def _handle_answer(spark: SparkSession, args: Namespace) -> None:
    """Process a batch of churn, value, segment and experiment requests."""
    models = args.models or f"{args.run}/{train.MODELS}"
    segments = args.segments or f"{args.run}/{train.SEGMENT_TABLE}"
    answer.answer_requests(spark, args.input, models, segments, args.run, args.output)


def _handle_segment(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """Look up one customer's stored segment."""
    segment = train.look_up_segment(spark, args.input, args.customer_id)
    if segment is None:
        raise MissingInputError(
            f"Customer {args.customer_id} has no segment in {args.input}."
        )
    return {"customer_id": args.customer_id, "segment": segment}


def _handle_sql_layer(spark: SparkSession, args: Namespace) -> None:
    """Load the typed and keyed tables into the catalog and create three views on them."""
    sql_layer.load_sql_layer(spark, args.input, args.output, args.database, args.as_of)
    sql_layer.summarise_load(spark, args.input, args.output, args.database).show()


def _handle_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query over incoming Parquet files."""
    source = args.input
    sink_options = {"output_folder": args.output, "every": args.every}
    match args.name:
        case "scores":
            model_store = args.models or model_store_path(spark, source)
            query = scoring.score_requests(
                stream_table(spark, source, REQUESTS), model_store, **sink_options
            )
        case "events":
            tables = stream_table(spark, source, EVENTS), read_table(
                spark, source, CUSTOMERS
            )
            query = facts.ingest_events(*tables, as_of=args.as_of, **sink_options)
        case "features":
            tables = stream_table(spark, source, EVENTS), stream_table(
                spark, source, TRANSACTIONS
            )
            query = facts.track_features(*tables, as_of=args.as_of, **sink_options)
        case "experiments":
            query = results.track_experiments(
                stream_table(spark, source, EXPERIMENTS), **sink_options
            )
        case "predictions":
            query = results.track_predictions(
                stream_table(spark, source, PREDICTIONS), **sink_options
            )
        case _:
            tables = stream_table(spark, source, REQUESTS), read_table(
                spark, source, MODELING_TABLE
            )
            query = results.track_request_drift(*tables, **sink_options)
    query.awaitTermination()


def _handle_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in analysis, and show the first rows or write the full result as Parquet."""
    result_df = discover_analyses()[args.name](spark, args.input)
    if args.output:
        write_parquet(result_df, f"{args.output}/{args.name}")
    else:
        result_df.show(truncate=40)


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp. A date-only value resolves to the end of that day."""
    try:
        return end_of_day(date.fromisoformat(text))
    except ValueError:
        return datetime.fromisoformat(text)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="loyalens", description="Customer analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    as_of_parser = ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=DEFAULT_AS_OF,
        help="UTC date or time (%(default)s)",
    )
    training_parser = ArgumentParser(add_help=False)
    for setting in _TRAINING_FLAGS:
        flag = f"--{setting.replace('_', '-')}"
        training_parser.add_argument(
            flag,
            type=int,
            default=getattr(DEFAULT_SETTINGS, setting),
            help="(%(default)s)",
        )
    models_parser = ArgumentParser(add_help=False)
    models_parser.add_argument(
        "--models", required=True, help="model store, such as <training output>/models"
    )

    def add_command(
        name: str, handler: Handler, input_help: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        sub.add_argument("--input", required=True, help=input_help)
        if handler is not _handle_segment:
            sub.add_argument(
                "--output",
                required=handler is not _handle_query,
                help="folder to write into",
            )
        sub.add_argument(
            "--split-csv",
            action="store_true",
            help="split large CSV files; no value may span lines",
        )
        sub.set_defaults(handler=handler)
        return sub

    sub = add_command("etl", _handle_etl, _FOLDER_HELP, as_of_parser)
    sub.add_argument(
        "--strict",
        action="store_true",
        help="fail on any violation instead of quarantining it",
    )

    add_command("train", _handle_train, _TABLE_HELP, training_parser)
    add_command("experiment", _handle_experiment, _TABLE_HELP)

    sub = add_command("explain", _handle_explain, _TABLE_HELP, models_parser)
    sub.add_argument(
        "--sample-size",
        type=int,
        default=explain.SAMPLE_SIZE,
        help="0 for all (%(default)s)",
    )

    sub = add_command("monitor", _handle_monitor, _TABLE_HELP)
    sub.add_argument(
        "--current",
        help="table to compare with the input, instead of halving the input",
    )

    sub = add_command("run", _handle_run, _FOLDER_HELP, as_of_parser, training_parser)
    sub.add_argument(
        "--light", action="store_true", help=f"only {', '.join(stages.LIGHT_RUN)}"
    )
    sub.add_argument("--stop-after", choices=stages.FULL_RUN)

    sub = add_command("backfill", _handle_backfill, _FOLDER_HELP)
    sub.add_argument("--dates", required=True, nargs="+", type=date.fromisoformat)
    sub.add_argument(
        "--replace", action="store_true", help="also rebuild dates that are stored"
    )

    add_command("deliveries", _handle_deliveries, _FOLDER_HELP, as_of_parser)

    sub = add_command("score", _handle_score, _FOLDER_HELP, as_of_parser, models_parser)
    sub.add_argument(
        "--run-id",
        required=True,
        help="a run that is stored already is not added again",
    )

    sub = add_command("answer", _handle_answer, _TABLE_HELP)
    sub.add_argument(
        "--run", required=True, help="output folder of the train and experiment jobs"
    )
    sub.add_argument("--models", help="model store to use instead of the run's")
    sub.add_argument(
        "--segments",
        help="table of customer_id and segment to use instead of the run's",
    )

    sub = add_command("segment", _handle_segment, "output folder of the train job")
    sub.add_argument("customer_id", type=int)

    sub = add_command("sql-layer", _handle_sql_layer, _FOLDER_HELP, as_of_parser)
    sub.add_argument("--database", default=sql_layer.DATABASE)

    sub = add_command(
        "stream",
        _handle_stream,
        "folder that holds the tables as Parquet",
        as_of_parser,
    )
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--every",
        help='interval such as "1 minute"; without it, stop once the backlog is done',
    )
    sub.add_argument(
        "--models", help="model store for scores (saved_models in the input folder)"
    )

    sub = add_command("query", _handle_query, _FOLDER_HELP)
    sub.add_argument("name", choices=discover_analyses(), metavar="name")
    sub.formatter_class = RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {func.__doc__.splitlines()[0]}"
        for name, func in discover_analyses().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the session configured by ``spark-submit``, or in a local session."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("loyalens").getOrCreate()
    try:
        with (
            session_settings(spark, {SPLIT_CONF_KEY: "true"} if args.split_csv else {}),
            csv_parquet_cache,
        ):
            report = args.handler(spark, args)
    except (MissingInputError, QualityGateError) as error:
        sys.exit(f"loyalens: {error}")
    if report is not None:
        print(json.dumps(report, indent=2, ensure_ascii=False))
