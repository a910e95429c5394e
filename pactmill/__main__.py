"""Run a built-in job from the command line or through ``spark-submit``."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from pactmill import queries
from pactmill.plans.folder import process_folder
from pactmill.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def get_available_jobs() -> Jobs:
    """Return the jobs from all subject modules in ``pactmill.queries``, keyed by name."""
    return discover_jobs(
        *(importlib.import_module(f"{queries.__name__}.{s}") for s in queries.SUBJECTS)
    )


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the contract jobs."""
    run_job(
        {**get_available_jobs(), "process_folder": process_folder}, "pactmill", argv
    )


def run_job(jobs: Jobs, program: str, argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and write its result or show the first rows."""
    summaries = (f"  {name}\n      {job.__doc__}" for name, job in jobs.items())
    parser = argparse.ArgumentParser(
        prog=f"python -m {program}",
        description=__doc__,
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", help="the folder of input tables; for process_folder, of files"
    )
    parser.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    job_group = parser.add_argument_group(
        "options of some jobs", argument_default=argparse.SUPPRESS
    )
    job_options = [
        job_group.add_argument(
            "--target", help="the warehouse folder to publish tables in"
        ),
        job_group.add_argument(
            "--contracts", help="report on this stored <warehouse>/<table>"
        ),
        job_group.add_argument(
            "--parallel-calls", type=int, help="the most model calls at once"
        ),
        job_group.add_argument(
            "--list-types",
            action=argparse.BooleanOptionalAction,
            help="list gold's clause types once per clause (the default), or count them",
        ),
    ]
    args = parser.parse_args(argv)

    job, job_kwargs = jobs[args.job], {}
    for option in (option for option in job_options if option.dest in args):
        if option.dest not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no {option.option_strings[0]}")
        job_kwargs[option.dest] = getattr(args, option.dest)
    result = job(build_session(args.local_cores), args.data_dir, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
