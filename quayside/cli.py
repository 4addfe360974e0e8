"""Command-line interface to run a configured batch of loads, or to list and run warehouse jobs."""

import argparse
import inspect
import json
import logging
import os
import re
import uuid
from collections.abc import Sequence
from pathlib import Path

from quayside.jobs.listing import discover_jobs
from quayside.operators.audit import Audit
from quayside.plans.batch import LoadSpec, run_batch
from quayside.plans.run_log import build_run_log
from quayside.session import build_session
from quayside.sinks.target import Target


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    return arguments.run(arguments)


def read_load_specs(path: Path) -> list[LoadSpec]:
    """Read load specs from a JSON file, expanding `${NAME}` environment variables (e.g. passwords) in source options."""

    def expand_env_vars(option: object) -> str:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], str(option))

    return [
        LoadSpec(
            **{
                **spec,
                "source": {
                    name: expand_env_vars(option)
                    for name, option in spec["source"].items()
                },
            }
        )
        for spec in json.loads(path.read_text(encoding="utf-8"))
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    batch_parser = subparsers.add_parser(
        "batch", help="run the loads in a JSON file and print one report per line"
    )
    batch_parser.add_argument("config", type=Path)
    batch_parser.add_argument("--source-env", default="prod")
    batch_parser.add_argument(
        "--run-id",
        default=str(uuid.uuid4()),
        help="repeat it to finish a run that was stopped",
    )
    batch_parser.add_argument(
        "--at-once", type=int, default=1, help="how many loads run side by side"
    )
    batch_parser.add_argument(
        "--run-log", help="a table to append the outcomes and their file statistics to"
    )
    batch_parser.set_defaults(run=_run_batch)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(run=_list_jobs)

    job_parser = subparsers.add_parser("job", help="run one job")
    job_parser.add_argument("name", choices=sorted(discover_jobs()), metavar="name")
    job_parser.add_argument("data_dir", help="the folder with the source tables")
    job_parser.add_argument(
        "--database", help="where a job that publishes tables puts them"
    )
    job_parser.add_argument(
        "--folder", help="the new folder that a delivery is written to"
    )
    job_parser.add_argument(
        "--run-id",
        help="names the run of a job that appends one load; a repeated id adds nothing",
    )
    job_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    job_parser.set_defaults(run=_run_job)
    return parser


def _run_batch(arguments: argparse.Namespace) -> int:
    specs = read_load_specs(arguments.config)
    audit = Audit(arguments.source_env, arguments.run_id, arguments.config.stem)
    spark = build_session()
    outcomes = run_batch(spark, specs, audit, arguments.at_once)
    for outcome in outcomes:
        print(json.dumps(outcome.summary(), default=str))
    if arguments.run_log:
        Target(spark, arguments.run_log).append(build_run_log(spark, outcomes, audit))
    return 0 if all(outcome.report for outcome in outcomes) else 1


def _list_jobs(arguments: argparse.Namespace) -> int:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    job = discover_jobs()[arguments.name]
    options = {
        name: value
        for name in ("database", "folder", "run_id")
        if (value := getattr(arguments, name))
    }
    if unsupported_options := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{arguments.name} takes no --{min(unsupported_options).replace('_', '-')}"
        )
    result_df = job(build_session(), arguments.data_dir, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()
    return 0
