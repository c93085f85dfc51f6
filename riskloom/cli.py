"""Command-line interface: ``python -m riskloom JOB DATA_DIR [--out-dir DIR] [job options]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import (
    binning,
    blocks,
    boosting,
    datasets,
    end_to_end,
    evaluation,
    features,
    importance,
    monitoring,
    profile,
    release,
    scorecards,
    scoring,
    submissions,
)
from riskloom.sources.store import TableStore
from riskloom.streaming import customers, monitors

_JOB_MODULES = (
    datasets,
    profile,
    features,
    blocks,
    binning,
    scorecards,
    release,
    boosting,
    scoring,
    importance,
    evaluation,
    monitoring,
    submissions,
    end_to_end,
    customers,
    monitors,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-default analytics on card statements."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir",
            help="the folder of input tables, or several separated by commas",
        )
        subparser.add_argument(
            "--out-dir", help="where to store the job's outputs and its result"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                is_string = param.annotation.startswith("str")
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=str if is_string else json.loads,
                    default=param.default,
                    metavar="TEXT" if is_string else "JSON",
                    help=f"default: {json.dumps(param.default)}",
                )
    return parser


def run_job(
    spark: SparkSession,
    job: Job,
    data_dir: str,
    out_dir: str | None = None,
    **options: Any,
) -> DataFrame:
    """Run a job and, if ``out_dir`` is set, write its result to ``results/JOB`` under that directory."""
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir
    result = job(spark, data_dir, **options)
    return (
        TableStore.at(spark, out_dir).write(f"results/{job.__name__}", result)
        if out_dir
        else result
    )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the arguments, run the selected job and show the first rows of its result."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    builder = SparkSession.builder.appName(f"riskloom {job.__name__}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
    run_job(spark, job, **options).show(truncate=24)
