"""Command-line interface: ``python -m wheelsdown <command>``. Exits with a non-zero status if the job fails."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wheelsdown.features.preprocessor import Preprocessor
from wheelsdown.operators.splits import DEFAULT_SPLITS, SPLIT_NAMES, Splits
from wheelsdown.plans.analyse import analyse_errors
from wheelsdown.plans.merge import merge_deliveries
from wheelsdown.plans.recalibrate import recalibrate
from wheelsdown.plans.score import score_schedule
from wheelsdown.plans.stages import STAGES, StagedRun
from wheelsdown.plans.studies import STUDIES, run_study
from wheelsdown.queries.catalog import QUERIES
from wheelsdown.runtime import build_session
from wheelsdown.schema import DataError
from wheelsdown.sources.incremental import compact
from wheelsdown.sources.tables import write_table
from wheelsdown.sources.workspace import job_scratch
from wheelsdown.streaming import dataset, monitors, schedule
from wheelsdown.streaming.feeds import read_feed

log = logging.getLogger(__name__)

# Maps each streaming job to its input table and the CLI option for its second input, if it has one.
STREAMS = {
    "clean": ("raw_flights", None),
    "delivery-quality": ("raw_flights", None),
    "daily-rate": ("flights", None),
    "thresholds": ("flight_scores", "--registry"),
    "encode": ("scheduled_flights", "--preprocessor"),
    "alerts": ("scheduled_flights", "--model"),
}


def _parse_splits(args: argparse.Namespace) -> Splits:
    return Splits(
        tuple(args.train_months), tuple(args.val_months), tuple(args.test_months)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    staged_run = StagedRun(spark, args.output, _parse_splits(args))
    staged_run.run(args.input, args.start, args.stop)
    if args.stop == STAGES[-1]:
        staged_run.outcome().show()


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    run_study(StagedRun(spark, args.run), args.name).show()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    merge_deliveries(spark.read.parquet(args.input), args.output).orderBy(
        "load_order", ascending=False
    ).show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    compact(spark, args.dataset)


def _recalibrate(spark: SparkSession, args: argparse.Namespace) -> None:
    recalibrate(
        spark.read.parquet(args.input),
        args.model,
        args.output,
        args.tuning_month,
        args.judging_month,
    ).show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    score_schedule(spark.read.parquet(args.input), args.model, args.output)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    scores, registry, flights = (
        spark.read.parquet(path) for path in (args.input, args.registry, args.flights)
    )
    analyse_errors(scores, registry, flights, args.output, _parse_splits(args)).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    with job_scratch(spark):
        result = QUERIES[args.name](spark, args.tables)
        (
            write_table(result, f"{args.output}/{args.name}") if args.output else result
        ).show(args.show)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_df = read_feed(spark, args.input, STREAMS[args.job][0], args.files_per_batch)
    stream_options = {"folder": args.output, "interval": args.interval}
    match args.job:
        case "clean":
            query = dataset.start_cleaning(stream_df, **stream_options)
        case "delivery-quality":
            query = monitors.start_delivery_quality(stream_df, **stream_options)
        case "daily-rate":
            query = monitors.start_daily_delay_rate(stream_df, **stream_options)
        case "thresholds":
            query = monitors.start_threshold_monitor(
                stream_df, spark.read.parquet(args.registry), **stream_options
            )
        case "encode":
            preprocessor = Preprocessor.load(spark, args.preprocessor)
            query = schedule.start_encoding(
                stream_df, preprocessor.history, preprocessor.hubs, **stream_options
            )
        case "alerts":
            query = schedule.start_alerts(stream_df, args.model, **stream_options)
    query.awaitTermination()


def _add_path_args(parser: argparse.ArgumentParser, input_help: str) -> None:
    parser.add_argument("input", help=input_help)
    parser.add_argument("output", help="folder for the results")


def _add_split_args(parser: argparse.ArgumentParser) -> None:
    for name in SPLIT_NAMES:
        parser.add_argument(
            f"--{name}-months",
            type=int,
            nargs="+",
            default=DEFAULT_SPLITS.months(name),
            metavar="M",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``handler`` to the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="wheelsdown", description="Flight-delay analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", help="load, explore, prepare, train and analyse; resumes a stopped run"
    )
    _add_path_args(run, "folder of monthly CSV downloads")
    run.add_argument("--start", choices=STAGES, help="redo the run from this stage")
    run.add_argument(
        "--stop", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    _add_split_args(run)
    run.set_defaults(handler=_run)

    study = commands.add_parser(
        "study", help="take a closer look at the models of a finished run"
    )
    study.add_argument("name", choices=STUDIES)
    study.add_argument("run", help="output folder of the run")
    study.set_defaults(handler=_study)

    merge = commands.add_parser(
        "merge", help="add new deliveries to a stored model dataset"
    )
    _add_path_args(merge, "Parquet table of raw records")
    merge.set_defaults(handler=_merge)

    compaction = commands.add_parser(
        "compact", help="snapshot a merged dataset, so that reads skip its change log"
    )
    compaction.add_argument("dataset", help="output folder of merge")
    compaction.set_defaults(handler=_compact)

    recalibration = commands.add_parser(
        "recalibrate", help="give a saved model a new threshold and calibration"
    )
    _add_path_args(recalibration, "Parquet table of flown flights")
    recalibration.add_argument(
        "--model", required=True, help="folder of a model bundle"
    )
    recalibration.add_argument(
        "--tuning-month", type=int, required=True, help="the month to retune on"
    )
    recalibration.add_argument(
        "--judging-month",
        type=int,
        required=True,
        help="the month to compare both versions on",
    )
    recalibration.set_defaults(handler=_recalibrate)

    score = commands.add_parser(
        "score", help="score scheduled flights with a saved model"
    )
    _add_path_args(score, "Parquet table of scheduled flights")
    score.add_argument("--model", required=True, help="folder of a model bundle")
    score.set_defaults(handler=_score)

    analyse = commands.add_parser("analyse", help="profile the errors in a score log")
    _add_path_args(analyse, "Parquet table of logged scores")
    analyse.add_argument(
        "--registry", required=True, help="Parquet table of released models"
    )
    analyse.add_argument(
        "--flights", required=True, help="Parquet table of the scored flights"
    )
    _add_split_args(analyse)
    analyse.set_defaults(handler=_analyse)

    queries = commands.add_parser(
        "query", help="run a ready-made query over a folder of Parquet tables"
    )
    query_subparsers = queries.add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, query_fn in QUERIES.items():
        query = query_subparsers.add_parser(
            name, help=query_fn.__doc__.replace("%", "%%")
        )
        query.add_argument(
            "tables",
            help="folder with flights.parquet, flight_scores.parquet and the like",
        )
        query.add_argument(
            "--output",
            help="folder in which to write the whole result, under the query's name",
        )
        query.add_argument(
            "--show", type=int, default=20, metavar="N", help="how many rows to print"
        )
        query.set_defaults(handler=_query)

    jobs = commands.add_parser("stream", help="run a streaming job").add_subparsers(
        dest="job", required=True
    )
    for name, (table, second_input_option) in STREAMS.items():
        job = jobs.add_parser(name)
        _add_path_args(job, f"folder in which Parquet files of {table} arrive")
        if second_input_option:
            job.add_argument(second_input_option, required=True, metavar="PATH")
        job.add_argument(
            "--interval", help="keep running and poll this often, e.g. '1 minute'"
        )
        job.add_argument("--files-per-batch", type=int)
        job.set_defaults(handler=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wheelsdown").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args)
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0
