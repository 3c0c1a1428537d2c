"""Turns a job function into a subcommand: each parameter after the session becomes an option."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args, get_origin

from leadloom.outcome import Outcome

OPTION_HELP = {
    "warehouse": "root folder of the warehouse",
    "tables": "folder of raw Parquet tables",
    "crm": "folder of the four CRM CSV exports",
    "leads": "folder in which lead events land as JSON lines",
    "landing": "folder in which the feed lands as JSON lines",
    "export": "folder for the sanitised Parquet datasets",
    "report": "folder for the report",
    "target": "folder of the table that the stream keeps",
    "schemas": "other schema names than the recorded or default ones, each as LAYER=NAME",
    "buckets": "the number of buckets of the histories from now on",
    "now": "the clock as an ISO time, by default the current time; UTC unless it has an offset",
    "strict": "fail where the job would otherwise skip or tolerate",
    "every": "keep running with this trigger interval, such as '1 minute', instead of stopping when caught up",
}


def utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


CONVERTERS = {datetime: utc_time, date: date.fromisoformat}


def add_job(commands, job: Callable[..., Outcome]) -> None:
    parser = commands.add_parser(
        job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
    )
    parser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_option(parameter)
        )


def _option(parameter: inspect.Parameter) -> dict:
    option = {"help": OPTION_HELP.get(parameter.name)}
    if parameter.annotation is bool:
        return {**option, "action": "store_true"}
    kind = (get_args(parameter.annotation) or [parameter.annotation])[0]
    option["type"] = CONVERTERS.get(kind, kind)
    if get_origin(parameter.annotation) is Sequence:
        option["nargs"] = "+"
    if parameter.name == "now":
        return {**option, "default": datetime.now(timezone.utc).isoformat()}
    if parameter.default is inspect.Parameter.empty:
        return {**option, "required": True}
    return {
        **option,
        "default": parameter.default,
        "help": option["help"] or "default: %(default)s",
    }
