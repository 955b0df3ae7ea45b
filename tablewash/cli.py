"""Audit, repair and deduplicate e-commerce tables."""

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tablewash import jobs, streaming
from tablewash.errors import DataQualityError, SchemaError
from tablewash.jobs.shop_run import ShopRun
from tablewash.session import build_session
from tablewash.sources.output import OutputFolder
from tablewash.streaming import orders, signups

STREAM_JOBS = {
    "clean_signups": signups.CleanSignups,
    "duplicate_signups": signups.DuplicateSignups,
    "signup_quality": signups.SignupQuality,
    "dedup_orders": orders.DedupOrders,
    "route_order_items": orders.RouteOrderItems,
    "price_alerts": orders.PriceAlerts,
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in job modules whose first parameters are ``spark, data_dir``."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_public = function.__module__ == module.name and not name.startswith(
                    "_"
                )
                if is_public and list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablewash").setLevel(logging.INFO)
    try:
        options.command(options)
    except (DataQualityError, SchemaError) as error:
        raise SystemExit(f"tablewash: {error}") from error


def _list(_: argparse.Namespace) -> None:
    """List the available jobs."""
    print(
        "\n".join(
            f"{name:32} {inspect.getdoc(job).splitlines()[0]}"
            for name, job in find_jobs().items()
        )
    )


def _run(options: argparse.Namespace) -> None:
    """Run a job on the input tables and show the first rows of its result."""
    spark = build_session()
    job = find_jobs()[options.job]
    job_kwargs = _filter_job_options(job, options)
    result = job(spark, **job_kwargs)
    if options.output_dir and "output_dir" not in job_kwargs:
        result = OutputFolder(spark, options.output_dir).publish(options.job, result)
    result.show(options.rows, truncate=60)


def _resume(options: argparse.Namespace) -> None:
    """Resume the latest clean_shop run in the output directory."""
    run = ShopRun.resume(build_session(), options.output_dir)
    run.finish()
    run.row_counts().show(truncate=False)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on files as they arrive in a directory."""
    job_class = STREAM_JOBS[options.job]
    job = job_class(build_session(), **_filter_job_options(job_class, options))
    job.start(options.inbox, options.every, options.partitions).awaitTermination()


def _filter_job_options(
    job: Callable[..., object], options: argparse.Namespace
) -> dict[str, object]:
    """Return the options that match a parameter in the job's signature."""
    return {
        name: value
        for name, value in vars(options).items()
        if name in inspect.signature(job).parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewash", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    run = add_command("run", _run)
    resume = add_command("resume", _resume)
    stream = add_command("stream", _stream)
    run.add_argument(
        "job",
        choices=find_jobs(),
        metavar="job",
        help="a name that the list command shows",
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    for command in (run, stream):
        command.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="the folder of the delivered tables",
        )
        command.add_argument(
            "--run-date", type=datetime.date.fromisoformat, help="default: today"
        )
    for command in (run, resume, stream):
        command.add_argument(
            "--output",
            dest="output_dir",
            required=command is not run,
            help="the folder to write to",
        )
    run.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    run.add_argument("--seed", type=int, default=0, help="for sampled_violation_rates")
    run.add_argument(
        "--strict",
        action="store_true",
        help="for retype_order_dates: fail on an unreadable date",
    )
    run.add_argument(
        "--no-line-breaks",
        dest="line_breaks",
        action="store_false",
        help="for load_extracts: no field holds a line break, so many tasks can read one file",
    )
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--partitions",
        type=int,
        help="of the stream's state; the first start fixes them for good",
    )
    return parser
