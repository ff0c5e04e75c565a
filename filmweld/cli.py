"""Command-line interface: ``python -m filmweld build | report | run | jobs``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import functions as F

from filmweld.errors import FilmweldError
from filmweld.functions.display import two_decimals, whole_with_commas
from filmweld.jobs import JOB_GROUPS, JOBS, Job
from filmweld.operators.cleaning import NUMERIC_COLUMNS, DEFAULT_MIN_AMOUNT
from filmweld.plans.build import BuildOptions, publish_folder
from filmweld.plans.dashboard import PREVIEW_FILMS, Dashboard, ViewSettings
from filmweld.session import create_session
from filmweld.sources.csv_files import read_csv, read_well_quoted_csv
from filmweld.sources.workspace import temporary_steps
from filmweld.streaming.feed import Pace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("filmweld").setLevel(logging.INFO)
    try:
        with temporary_steps():
            options.command(options)
    except FilmweldError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="filmweld", description="Match a film catalogue with ratings on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    build = subparsers.add_parser(
        "build", help="build the final dataset from a folder with two CSV sources"
    )
    build.add_argument("input_dir")
    build.add_argument("output_dir")
    build.add_argument("--budget-floor", type=int, default=DEFAULT_MIN_AMOUNT)
    build.add_argument("--revenue-floor", type=int, default=DEFAULT_MIN_AMOUNT)
    build.add_argument(
        "--parts",
        action="store_true",
        help="let all tasks write part files instead of one file",
    )
    split = build.add_mutually_exclusive_group()
    split.add_argument(
        "--single-line",
        action="store_true",
        help="split large files; no field may hold a line break",
    )
    split.add_argument(
        "--well-quoted",
        action="store_true",
        help="split large files; no quote may stand unquoted",
    )
    build.add_argument(
        "--match-empty-keys",
        action="store_true",
        help="let all-non-ASCII titles match each other",
    )
    build.add_argument(
        "--allow-self-match",
        action="store_true",
        help="let one file serve as both sources",
    )
    build.set_defaults(command=_build)

    report = subparsers.add_parser(
        "report", help="print the dashboard's panels for an exported dataset"
    )
    report.add_argument("dataset")
    report.add_argument("--min-rating", type=float)
    report.add_argument("--max-rating", type=float)
    report.add_argument(
        "--genres",
        nargs="*",
        help="default: every genre; give none to turn the filter off",
    )
    report.add_argument(
        "--whole-words",
        action="store_true",
        help="let Fiction also select Science Fiction",
    )
    report.add_argument(
        "--sort-by", choices=NUMERIC_COLUMNS, default=NUMERIC_COLUMNS[0]
    )
    report.add_argument("--ascending", action="store_true")
    report.add_argument(
        "--rows", type=int, default=PREVIEW_FILMS, help="most rows to print per panel"
    )
    report.set_defaults(command=_report)

    run = subparsers.add_parser(
        "run", help="run a job on a folder of raw Parquet tables"
    )
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output-dir",
        help="where a job that stores tables, exports or models keeps them",
    )
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, for example '1 minute'",
    )
    run.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="another parameter of the job, such as tolerance=1 or retrain=false",
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet table instead of printing it",
    )
    run.set_defaults(command=_run)

    jobs = subparsers.add_parser("jobs", help="list the jobs, or describe one")
    jobs.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    jobs.set_defaults(command=_describe_jobs)
    return parser


def _build(options: argparse.Namespace) -> None:
    build_options = BuildOptions(
        budget_floor=options.budget_floor,
        revenue_floor=options.revenue_floor,
        single_file=not options.parts,
        match_empty_keys=options.match_empty_keys,
    )
    reader = (
        read_well_quoted_csv
        if options.well_quoted
        else partial(read_csv, multi_line=not options.single_line)
    )
    publish_folder(
        create_session(),
        options.input_dir,
        options.output_dir,
        build_options,
        read=reader,
        allow_self_match=options.allow_self_match,
    )


def _report(options: argparse.Namespace) -> None:
    settings = ViewSettings(
        options.min_rating,
        options.max_rating,
        options.genres,
        options.whole_words,
        options.sort_by,
        options.ascending,
    )
    dashboard = Dashboard.open(create_session(), options.dataset, settings)
    formatted_columns = {
        "mean_rating": two_decimals(F.col("mean_rating")),
        "mean_revenue": whole_with_commas(F.col("mean_revenue")),
        "top_revenue": whole_with_commas(F.col("top_revenue")),
    }
    panels = {
        "Figures": dashboard.figures().withColumns(formatted_columns),
        "Genres": dashboard.genres().orderBy("genre"),
        "Films per rating": dashboard.histogram().orderBy("letterboxd_rating"),
        "Preview": dashboard.preview(),
        "Highest revenue": dashboard.top_revenue(),
    }
    for heading, panel in panels.items():
        print(heading)
        panel.show(options.rows, truncate=60)


def _parameter(argument: str) -> tuple[str, object]:
    name, _, value = argument.partition("=")
    return name, json.loads(value)


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    parameters = dict(options.set)
    if options.output_dir:
        parameters["output_dir"] = options.output_dir
    if options.every:
        parameters["pace"] = Pace(interval=options.every)
    allowed = _get_job_parameters(job)
    if unknown := sorted(parameters.keys() - allowed):
        raise FilmweldError(
            f"{options.job} takes no {', '.join(unknown)}; it takes {', '.join(allowed) or 'nothing'}"
        )

    result = job(create_session(), options.data_dir, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _describe_jobs(options: argparse.Namespace) -> None:
    if options.job:
        job = JOBS[options.job]
        parameters = (
            f"{name}={parameter.default}"
            for name, parameter in _get_job_parameters(job).items()
        )
        print(
            inspect.getdoc(job),
            f"Parameters: {', '.join(parameters) or 'none'}",
            sep="\n\n",
        )
        return
    for heading, jobs in JOB_GROUPS.items():
        print(heading)
        for job in jobs:
            print(f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0]}")


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])
