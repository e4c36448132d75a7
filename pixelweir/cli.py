"""Command-line interface: ``python -m pixelweir ingest | send | run``."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelweir import options
from pixelweir.jobs.ingest import ingest_images
from pixelweir.jobs.send import lines_folder, send_folder
from pixelweir.options import LoaderOptions
from pixelweir.session import session_builder
from pixelweir.sources.folder import read_class_folders, read_image_files
from pixelweir.streaming.modes import run

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.action(session_builder().getOrCreate(), args).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    loader_options = _build_loader_options(args)
    files_df = read_image_files(spark, args.folder)
    class_folders = read_class_folders(spark, args.folder)
    images_df = ingest_images(
        files_df, class_folders, args.out, loader_options, args.strict
    )
    return (
        images_df.groupBy("split", "class_name").count().orderBy("split", "class_name")
    )


def _send(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sent_df = send_folder(
        spark,
        args.folder,
        args.out,
        args.batch_size,
        args.split,
        options=_build_loader_options(args),
        seed=args.seed,
        lines_per_file=args.lines_per_file,
        another_pass=args.another_pass,
    )
    counts_df = sent_df.agg(
        F.count("*").alias("records"), F.count_distinct("batch_no").alias("batches")
    )
    return counts_df.withColumn(
        "lines", F.lit(lines_folder(spark, args.out, args.split))
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report_df = run(
        spark,
        args.mode,
        args.model,
        args.save_path,
        args.lines,
        args.out,
        extractor=(
            dict(args.extractor_set, name=args.extractor)
            if args.extractor_set
            else args.extractor
        ),
        model_settings=dict(args.set),
        cumulative=args.cumulative,
        consecutive_idle=args.consecutive_idle,
        interval_seconds=None if args.drain else args.interval,
        files_per_trigger=args.files_per_trigger,
        bytes_per_trigger=args.bytes_per_trigger,
    )
    return report_df.drop("classes")


def _build_loader_options(args: argparse.Namespace) -> LoaderOptions:
    return LoaderOptions(
        args.label_mode, args.color_mode, args.interpolation, *args.size
    )


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pixelweir", description="Classify labelled images on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    ingest_parser = subparsers.add_parser(
        "ingest", help="load an image folder into tables"
    )
    ingest_parser.set_defaults(action=_ingest)
    _add_loader_arguments(ingest_parser)
    ingest_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on unreadable images and unknown classes",
    )

    send_parser = subparsers.add_parser(
        "send", help="write a split as JSON batch lines"
    )
    send_parser.set_defaults(action=_send)
    _add_loader_arguments(send_parser)
    send_parser.add_argument(
        "--batch-size", "--batch_size", type=int, required=True, help="images per line"
    )
    send_parser.add_argument("--split", default="train")
    send_parser.add_argument(
        "--seed", type=int, default=options.SEED, help="decides the order of the images"
    )
    send_parser.add_argument(
        "--lines-per-file", type=int, help="lets a consumer take a few lines at a time"
    )
    send_parser.add_argument(
        "--another-pass",
        action="store_true",
        help="add to the earlier lines instead of replacing them",
    )

    run_parser = subparsers.add_parser("run", help="train or predict on arriving lines")
    run_parser.set_defaults(action=_run)
    _add_run_arguments(run_parser)
    return parser


def _add_loader_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, help="root of the tree <split>/<class>/<image>"
    )
    parser.add_argument("--out", required=True, help="folder for the job's tables")
    parser.add_argument("--label-mode", choices=options.LABEL_MODES, default="int")
    parser.add_argument("--color-mode", choices=options.COLOR_MODES, default="rgb")
    parser.add_argument(
        "--interpolation", choices=options.INTERPOLATIONS, default="bilinear"
    )
    parser.add_argument(
        "--size",
        nargs=2,
        type=int,
        metavar=("WIDTH", "HEIGHT"),
        default=[options.IMAGE_SIDE] * 2,
    )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--mode", choices=options.RUN_MODES, required=True)
    parser.add_argument("--model", choices=options.MODEL_KINDS, required=True)
    parser.add_argument(
        "--save-path", "--save_path", required=True, help="where the model is kept"
    )
    parser.add_argument(
        "--lines",
        required=True,
        help="folder in which line files arrive, or tcp://host:port",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for checkpoint and tables; reuse it to resume",
    )
    parser.add_argument(
        "--interval",
        type=float,
        default=options.BATCH_SECONDS,
        help="seconds per micro-batch",
    )
    parser.add_argument(
        "--files-per-trigger", type=int, help="most files to take in one micro-batch"
    )
    parser.add_argument(
        "--bytes-per-trigger",
        type=int,
        default=options.BYTES_PER_TRIGGER,
        help="or else, most bytes",
    )
    parser.add_argument(
        "--drain", action="store_true", help="take the lines that are there, then end"
    )

    train_group = parser.add_argument_group("train mode")
    train_group.add_argument(
        "--extractor",
        default=options.DEFAULT_EXTRACTOR,
        help="built-in name or module:function",
    )
    for option, help_text in (
        ("--extractor-set", "settings of a built-in extractor"),
        ("--set", "model settings"),
    ):
        train_group.add_argument(
            option,
            type=_parse_setting,
            nargs="+",
            default=[],
            metavar="NAME=VALUE",
            help=help_text,
        )
    train_group.add_argument(
        "--cumulative", action="store_true", help="train on all batches so far"
    )

    predict_group = parser.add_argument_group("predict mode")
    predict_group.add_argument(
        "--consecutive-idle",
        action="store_true",
        help="end only at three idle intervals in a row",
    )
