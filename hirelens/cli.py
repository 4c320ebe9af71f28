"""Run a job by name: ``python -m hirelens JOB --source LOCATION [options]``.

A location is a folder or a JDBC URL. Database credentials come from the environment, in DB_USER and DB_PASSWORD, so
that they stay out of process listings; DB_CONNECTIONS limits the parallel connections.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Any, Literal, get_args, get_origin

from hirelens.catalog import JOBS, JOBS_BY_CATEGORY, Job
from hirelens.session import build_session
from hirelens.sources import Database, Location, files

log = logging.getLogger(__name__)

CREDENTIAL_ENV_VARS = {"user": "DB_USER", "password": "DB_PASSWORD"}


def location(text: str) -> Location:
    """The folder or the database that ``text`` names."""
    if not text.startswith("jdbc:"):
        return text
    properties = {
        name: os.environ[variable]
        for name, variable in CREDENTIAL_ENV_VARS.items()
        if variable in os.environ
    }
    if text.startswith("jdbc:postgresql:"):
        # Java does not find this class by itself in a jar that spark-submit adds.
        properties["driver"] = "org.postgresql.Driver"
    return Database(
        text,
        properties,
        connections=int(os.environ.get("DB_CONNECTIONS", Database.connections)),
    )


def instant(text: str) -> datetime:
    """An ISO date and time, in UTC unless it gives an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def build_parser(today: date) -> argparse.ArgumentParser:
    """One command per job, with an option for each of its parameters.

    Run dates default to ``today``. All other dates must be given, since no default suits every calendar.
    """
    as_written = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "hirelens",
        description=__doc__,
        epilog=_format_job_list(),
        formatter_class=as_written,
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        command = commands.add_parser(
            name, description=inspect.getdoc(job), formatter_class=as_written
        )
        _spark, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter, today),
            )
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="save the result as Parquet, in a new folder",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that ``arguments`` name, and save its result or show the first rows of it."""
    options = vars(build_parser(date.today()).parse_args(arguments))
    name = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hirelens").setLevel(logging.INFO)
    log.info("running %s with %s", name, options)
    for destination in ("target", "outbox"):
        if destination in options and options[destination] is None:
            log.warning(
                "no --%s: what %s would write there is gone when it ends",
                destination,
                name,
            )

    spark = build_session(f"hirelens {name}")
    result = JOBS[name](spark, **options)
    if output:
        files.publish(spark, output, result.write.parquet)
    else:
        result.show(truncate=40)
    log.info("finished %s", name)


def _build_option_kwargs(parameter: inspect.Parameter, today: date) -> dict[str, Any]:
    types = get_args(parameter.annotation) or (parameter.annotation,)
    if get_origin(parameter.annotation) is Literal:
        return {"choices": types, "required": True}
    if date in types:
        as_day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
        run_dates = {
            "run_date": {"default": today},
            "run_dates": {"default": [today], "nargs": "+"},
        }
        return as_day | run_dates.get(parameter.name, {"required": True})
    converters = {Database: location, datetime: instant, int: int, str: str}
    return {
        "type": next(
            converter for kind, converter in converters.items() if kind in types
        ),
        "default": parameter.default,
        "required": parameter.default is parameter.empty
        or isinstance(parameter.default, datetime),
    }


def _format_job_list() -> str:
    def entry(job: Job) -> str:
        return f"  {job.__name__}\n      {job.__doc__.splitlines()[0]}"

    return "\n\n".join(
        "\n".join([f"{subject}:", *map(entry, jobs)])
        for subject, jobs in JOBS_BY_CATEGORY.items()
    )
