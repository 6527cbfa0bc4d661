"""Run one cellar job from the command line, e.g. under ``spark-submit``.

    spark-submit -m cellar train_job /data/tables
    python -m cellar weighted_f1 /data/tables --show 20
    python -m cellar confusion_matrix /data/tables --output /data/reports/confusion
    python -m cellar train_files_job /data/tables --training-files '/data/2025/*.csv' \\
        --validation-files '/data/2026/*.csv' --model-path /data/models/grade

A job's own parameters (paths, versions, thresholds) are options; see
``python -m cellar JOB --help``.

The job's result is written as Parquet to ``--output`` (replacing earlier
output) or shown. The session comes from ``SparkSession.builder`` so that
``spark-submit`` options and ``spark-defaults.conf`` apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from cellar.plans import (
    chemistry, corrections, delivered_models, drift, ingest, model_checks, model_studies, modeling,
    operations, reports, samples, score_confidence, score_quality, score_review,
    wineries)

MODULES = [ingest, samples, chemistry, wineries, corrections, score_quality, score_review,
           reports, modeling, delivered_models, model_checks, model_studies,
           score_confidence, drift, operations]


def jobs() -> dict:
    """Every public job function ``(spark, tables_dir, ...) -> DataFrame`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


# How the text of an option becomes a parameter, by the parameter's annotation.
# Parameters of other types (DataFrames, grids) can only be passed in Python.
OPTION_TYPES = {"str": str, "str | None": str, "int": int, "float": float,
                "datetime": datetime.fromisoformat}


def argument_parser(registry: dict) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cellar", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, fn in sorted(registry.items()):
        command = commands.add_parser(name, help=(fn.__doc__ or "").partition("\n")[0].replace("%", "%%"),
                                      allow_abbrev=False)
        command.add_argument("tables_dir", help="folder holding the laboratory tables")
        command.add_argument("--output", help="write the result as Parquet here")
        command.add_argument("--show", type=int, default=20, help="rows to show when not writing")
        for p in job_options(fn):
            command.add_argument("--" + p.name.replace("_", "-"), default=p.default,
                                 type=OPTION_TYPES[p.annotation])
    return parser


def job_options(fn) -> list[inspect.Parameter]:
    """The parameters of a job that the command line can set."""
    return [p for p in list(inspect.signature(fn).parameters.values())[2:]
            if p.annotation in OPTION_TYPES and p.default is not inspect.Parameter.empty]


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    args = argument_parser(registry).parse_args(argv)
    options = {p.name: getattr(args, p.name) for p in job_options(registry[args.job])}
    spark = SparkSession.builder.appName(f"cellar-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
