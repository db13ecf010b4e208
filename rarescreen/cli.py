"""Command-line interface for the jobs: ``python -m rarescreen <command> --help``.

Omitted options use the defaults defined and documented by the job function.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rarescreen.models.tuning import GRIDS
from rarescreen.operators.rebalancing import SAMPLERS
from rarescreen.plans import datasets
from rarescreen.plans.assessment import evaluate_log
from rarescreen.plans.boosting import train_from_vectors
from rarescreen.plans.comparison import compare_families, compare_samplers, tune_family
from rarescreen.plans.conversion import SCHEMA_MODES, convert_csv
from rarescreen.plans.deployment import build_final_model, score_applications
from rarescreen.plans.exploration import explore
from rarescreen.plans.feature_selection import select_features
from rarescreen.plans.features import build_features
from rarescreen.plans.holdout import BASELINES, build_baseline
from rarescreen.plans.study import run_study
from rarescreen.plans.validation import validate_table
from rarescreen.plans.wide_table import write_wide_table
from rarescreen.plans.workflow import STAGES, run_workflow
from rarescreen.reporting import log
from rarescreen.runtime import build_session
from rarescreen.sources.tables import read_spread
from rarescreen.streaming import intake, monitoring
from rarescreen.streaming.plumbing import read_feed, read_score_log

Reader = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    read = options.pop("read")
    input_path = options.pop("input_path")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark_conf = dict(options.pop("conf", []))
    spark = build_session(f"rarescreen {options.pop('command')}", spark_conf)
    input_args = [read(spark, input_path)] if read else [spark, input_path]
    result = job(*input_args, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rarescreen", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *path_options: str, read: Reader | None = None
    ) -> Callable:
        """Register a subcommand with its path options and return its ``add_argument`` method."""
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job, read=read)
        for option in ("input", *path_options):
            subparser.add_argument(f"--{option}", dest=f"{option}_path", required=True)
        subparser.add_argument(
            "--conf",
            action="append",
            type=_parse_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return subparser.add_argument

    _add_preparation_commands(add_command)
    _add_dataset_commands(add_command)
    _add_modelling_commands(add_command)
    _add_streaming_commands(add_command)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _add_preparation_commands(add_command: Callable) -> None:
    add_arg = add_command("convert", convert_csv, "output")
    add_arg("--sample", dest="sample_path", help="where to write a stratified sample")
    add_arg("--fraction", type=float, help="the sample's share of every class")
    add_arg("--label", help="the label column")
    add_arg("--types", choices=SCHEMA_MODES)
    add_arg("--schema", help="the declared columns, as in 'id bigint, age int'")

    add_arg = add_command("features", build_features, "output", "encoder")
    add_arg(
        "--exclude",
        nargs="*",
        metavar="COLUMN",
        help="more columns that are no features",
    )
    add_arg("--label", help="the label column")
    add_arg("--scaler", help="minmax or standard")
    add_arg("--fill-gaps", action="store_true", help="write the mean in place of NaN")
    add_arg(
        "--ml-vectors",
        action="store_true",
        help="write Spark ML vectors instead of arrays",
    )
    add_widen_arg = add_command("widen", write_wide_table, "output", read=read_spread)
    add_widen_arg("--replace", action="store_true", help="overwrite earlier output")
    for add_arg in (add_arg, add_widen_arg):
        add_arg(
            "--most-categories",
            type=int,
            help="refuse a table with more categories in all",
        )

    add_arg = add_command("explore", explore, "output", read=read_spread)
    add_arg("--label", help="the label column")
    add_arg = add_command(
        "select-features", select_features, "output", read=read_spread
    )
    add_arg("--best", type=int, help="how many features each ranking selects")


def _add_dataset_commands(add_command: Callable) -> None:
    add_arg = add_command(
        "impute", datasets.write_imputed, "output", "imputer", read=read_spread
    )
    add_arg(
        "--reuse", action="store_true", help="load the imputer instead of fitting it"
    )
    add_arg = add_command("split", datasets.write_split, "output", read=read_spread)
    add_arg("--test-share", type=float)

    add_arg = add_command(
        "rebalance", datasets.write_rebalanced, "output", read=read_spread
    )
    add_arg("--sampler", required=True, choices=SAMPLERS)
    add_arg("--ratio", type=float, help="fraud rows per other row afterwards")
    add_thin_arg = add_command(
        "thin", datasets.write_thinned, "output", read=read_spread
    )
    add_thin_arg("--ratio", type=float, help="fraud rows per other row afterwards")
    add_drop_links_arg = add_command(
        "drop-links", datasets.write_without_links, "output", read=read_spread
    )
    for add_arg in (add_thin_arg, add_drop_links_arg):
        add_arg(
            "--slack",
            type=float,
            help="by what share a neighbour may be too far; 0 is exact",
        )


def _add_modelling_commands(add_command: Callable) -> None:
    add_arg = add_command("train", train_from_vectors, "model")
    add_arg("--ratio", type=float, help="fraud rows per other row after oversampling")
    add_arg("--fraction", type=float, help="the share of the vectors to train on")
    add_arg("--resume", action="store_true", help="add trees to the saved model")
    add_arg(
        "--repeated-ids",
        dest="unique_ids",
        action="store_false",
        help="ids repeat or are null",
    )

    add_arg = add_command("workflow", run_workflow, "work")
    add_arg("--stage", choices=STAGES, help="run only this stage")
    add_arg("--resume", action="store_true", help="go on after the last finished stage")
    add_arg("--fraction", type=float, help="the share of the labelled rows to train on")

    add_arg = add_command("validate", validate_table, "output", read=read_spread)
    add_arg("--folds", type=int)

    add_arg = add_command("baseline", build_baseline, "model", read=read_spread)
    add_arg("--family", choices=BASELINES)
    add_arg(
        "--weighted",
        action="store_true",
        help="give both classes the same total weight",
    )
    add_arg(
        "--select",
        action="store_true",
        help="use only features of at least mean importance",
    )

    add_arg = add_command(
        "compare-samplers", compare_samplers, "output", read=read_spread
    )
    add_arg("--samplers", nargs="+", choices=SAMPLERS)
    add_arg("--folds", type=int)

    add_arg = add_command("tune", tune_family, "model", read=read_spread)
    add_arg("--family", dest="grid", required=True, choices=GRIDS)
    add_arg("--folds", type=int)

    add_command("compare-models", compare_families, "output", read=read_spread)
    add_arg = add_command("final-model", build_final_model, "model", read=read_spread)
    add_arg("--test-table", required=True, help="the named table for the test rows")
    add_arg("--test-location", help="where that table's files go")
    add_arg = add_command("study", run_study, "output", read=read_spread)
    add_arg("--test-table", required=True, help="the named table for the test rows")

    _add_encoder_option(
        add_command("score", score_applications, "model", "output", read=read_spread)
    )
    add_arg = add_command("evaluate", evaluate_log, "output", read=read_spread)
    add_arg(
        "--by",
        nargs="+",
        metavar="COLUMN",
        help="the columns that tell the models apart",
    )
    add_arg(
        "--target-fpr",
        type=float,
        help="the false-positive rate to choose thresholds for",
    )


def _add_encoder_option(add_arg: Callable) -> None:
    add_arg(
        "--encoder",
        dest="encoder_path",
        help="the encoders of a model from train or workflow",
    )


def _add_streaming_commands(add_command: Callable) -> None:
    sink_options = ("output", "checkpoint")
    add_score_arg = add_command(
        "stream-score", intake.score_feed, "model", *sink_options, read=read_feed
    )
    _add_encoder_option(add_score_arg)
    for add_arg in (
        add_command("stream-convert", intake.ingest_csv, *sink_options),
        add_command(
            "stream-encode",
            intake.encode_feed,
            "encoder",
            *sink_options,
            read=read_feed,
        ),
        add_score_arg,
        add_command(
            "stream-profile", monitoring.track_profile, *sink_options, read=read_feed
        ),
        add_command(
            "stream-confusion",
            monitoring.track_confusion,
            *sink_options,
            read=read_score_log,
        ),
    ):
        add_arg(
            "--every",
            help="keep running and look for files this often, as in '1 minute'",
        )
