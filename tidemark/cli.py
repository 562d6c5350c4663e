"""Command-line interface. Each launch prints its report as a line of JSON."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import tomllib
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from tidemark.errors import SettingsError
from tidemark.functions.positions import Position
from tidemark.operators.chunking import UNLIMITED
from tidemark.plans.budget import drain_within_budget
from tidemark.plans.extract import extraction
from tidemark.plans.job import Job
from tidemark.sources.dispatch import Source
from tidemark.storage.formats import CSV, PARQUET, Csv


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Invalid settings exit with status 2; launch errors propagate so schedulers detect them."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    with open(args.settings, "rb") as file:
        settings = tomllib.load(file)
    if args.chunk_size is not None:
        settings["chunk_size"] = args.chunk_size
    try:
        job = build_job(
            SparkSession.builder.appName("tidemark").getOrCreate(), settings
        )
        for result in _run(job, args):
            print(json.dumps(result and asdict(result)))
    except SettingsError as error:
        parser.error(str(error))
    return 0


def build_job(spark: SparkSession, settings: dict) -> Job:
    """Build a job from a dict of `extraction` arguments given as plain values.

    `source` is a mapping of `Source` fields, `output_format` is a format name, and `transform` is
    a function's import path, such as `my_package.cleaning:drop_blanks`.
    """
    settings = dict(settings)
    try:
        inspect.signature(extraction).bind(spark, **settings)
        settings["source"] = Source(**settings["source"])
    except TypeError as error:
        raise SettingsError(
            f"the settings are incomplete or misspelt: {error}"
        ) from error
    if "transform" in settings:
        settings["transform"] = pkgutil.resolve_name(settings["transform"])
    sort_columns = (settings["cursor"], *settings.get("key", ()))
    formats = {
        "csv": CSV,
        "single_csv": Csv(single_file=True, sort_by=sort_columns),
        "parquet": PARQUET,
    }
    format_name = settings.pop("output_format", "csv")
    if format_name not in formats:
        raise SettingsError(
            f"output_format is one of {', '.join(formats)}, not {format_name!r}"
        )
    return extraction(spark, output_format=formats[format_name], **settings)


def _run(job: Job, args: argparse.Namespace) -> list:
    if args.command == "launch":
        return [job.launch()]
    if args.command == "drain" and args.seconds is None:
        return job.drain()
    if args.command == "drain":
        return [launch.report for launch in drain_within_budget(job, args.seconds)]
    if args.command == "move":
        job.move_to(Position(args.offset))
    return [job.position()]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Resumable extraction on Spark."
    )
    parser.add_argument("settings", help="the job's TOML file")
    subparsers = parser.add_subparsers(dest="command", required=True)
    launch_parser = subparsers.add_parser("launch", help="deliver the next chunk")
    drain_parser = subparsers.add_parser(
        "drain", help="launch until nothing is pending"
    )
    for subparser in (launch_parser, drain_parser):
        subparser.add_argument(
            "--chunk-size", type=int, help="rows per launch; overrides the file"
        )
    drain_parser.add_argument(
        "--seconds", type=float, help="size the chunks to stop within this time"
    )
    position_parser = subparsers.add_parser("position", help="print the saved position")
    move_parser = subparsers.add_parser(
        "move", help="save an offset by hand, to replay or to skip rows"
    )
    move_parser.add_argument("offset", type=int)
    for subparser in (position_parser, move_parser):
        subparser.set_defaults(chunk_size=UNLIMITED)
    return parser
