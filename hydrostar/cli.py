"""Command-line interface: ``python -m hydrostar JOB --source FOLDER [--target FOLDER] [options]``.

Every public function in the job modules whose first parameter is ``spark`` is exposed as a job.
Its remaining parameters become the job's options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path
from typing import Any

from hydrostar.learning import demand, leaks, profiles
from hydrostar.learning import faults as fault_models
from hydrostar.plans.anomalies import backtest, detector, triage, variants
from hydrostar.plans.anomalies import preview as detector_preview
from hydrostar.plans.faults import outages, repairs
from hydrostar.plans.incremental import as_of, dimensions, facts, refresh, totals
from hydrostar.plans.intake import checks, ingest, loading
from hydrostar.plans.metering import accounts, registers, schedule, seasons, shifts
from hydrostar.plans.reports import consumption, dashboard, sketches, views
from hydrostar.plans.warehouse import (
    catalog,
    databases,
    export,
    load,
    nightly,
    reconcile,
    snapshot,
    strict,
)
from hydrostar.plans.warehouse import preview as load_preview
from hydrostar.session import build_session
from hydrostar.sources.jdbc import Database
from hydrostar.sources.names import NAMES_BY_LANGUAGE
from hydrostar.sources.store import Store
from hydrostar.streaming import faults as fault_streams
from hydrostar.streaming import readings as reading_streams
from hydrostar.streaming.runner import Pace

JOB_MODULES = (
    *(
        load,
        strict,
        snapshot,
        nightly,
        databases,
        export,
        catalog,
        reconcile,
        load_preview,
    ),
    *(detector, variants, triage, backtest, detector_preview),
    *(dashboard, consumption, sketches, views),
    *(ingest, checks, loading),
    *(registers, schedule, seasons, shifts, accounts),
    *(outages, repairs),
    *(dimensions, facts, totals, as_of, refresh),
    *(reading_streams, fault_streams),
    *(demand, leaks, fault_models, profiles),
)

_PARSERS = {
    "int": int,
    "float": float,
    "str": str,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def get_jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def read_database(path: str) -> Database:
    """Read connection settings from a JSON file, keeping passwords off the command line."""
    settings = json.loads(Path(path).read_text())
    names = {
        **NAMES_BY_LANGUAGE[settings.pop("language", "en")],
        **settings.pop("names", {}),
    }
    return Database(**settings, names=names)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hydrostar", description="Water-utility jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        help_text = inspect.getdoc(job).replace("%", "%%")
        command = subparsers.add_parser(
            name, help=help_text.split("\n")[0], description=help_text
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(command, parameter)
        command.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="rows of the result to print"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    type_name = parameter.annotation.removesuffix(" | None").removesuffix(" | Store")
    element_type = type_name.removeprefix("Sequence[").removesuffix("]")
    db_kwargs = {
        "type": read_database,
        "metavar": "JSON",
        "help": "file of connection settings",
    }
    if type_name == "Source":
        group = command.add_mutually_exclusive_group(required=True)
        group.add_argument(
            "--source", help="folder with one <table>.parquet per input table"
        )
        group.add_argument(
            "--source-store", help="a loaded warehouse or a landing area"
        )
        group.add_argument("--source-database", dest="source", **db_kwargs)
    elif type_name == "Target":
        command.add_argument(
            "--target", required=True, help="folder of the tables to write"
        )
    elif type_name == "Database":
        command.add_argument(
            "--target-database", dest=parameter.name, required=True, **db_kwargs
        )
    elif type_name == "Pace":
        command.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
        command.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        command.add_argument(
            "--state-partitions", type=int, help="stores that hold the state"
        )
    elif element_type in _PARSERS:
        required = parameter.default is parameter.empty
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_PARSERS[element_type],
            nargs="+" if element_type != type_name else None,
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default}",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print or write its result."""
    options: dict[str, Any] = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hydrostar").setLevel(logging.INFO)
    job = get_jobs()[options.pop("job")]
    output = options.pop("output")
    limit = options.pop("rows")
    spark = build_session(options.pop("master"))
    if store_path := options.pop("source_store", None):
        options["source"] = Store(spark, store_path)
    if "every" in options:
        options["pace"] = Pace(*[options.pop(field.name) for field in fields(Pace)])
    result = job(spark, **options)
    if result is None:
        return
    if output:
        result.write.parquet(output)
    else:
        result.show(limit, truncate=False)
