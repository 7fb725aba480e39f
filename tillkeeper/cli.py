"""The command line: one subcommand per plan, with an option for each of its parameters."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from types import ModuleType

from pyspark.sql import DataFrame

from tillkeeper.plans import (
    auditing,
    changes,
    estimates,
    monitoring,
    recovery,
    reports,
    security,
    streams,
    upkeep,
)
from tillkeeper.session import get_session

MODULES = (
    reports,
    changes,
    auditing,
    security,
    recovery,
    monitoring,
    upkeep,
    streams,
    estimates,
)

# A backup in a scratch folder would be gone when the command ends.
ALWAYS_REQUIRED = {"backups"}


def discover_plans(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Every plan of the modules, by name."""
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """Run one plan, and show its result or write it to a new Parquet folder."""
    plans = discover_plans(modules)
    options = vars(_build_parser(plans).parse_args(arguments))
    name, output, rows = map(options.pop, ("plan", "output", "show"))
    logging.basicConfig(format="%(asctime)s %(message)s", datefmt="%Y-%m-%d %H:%M:%S")
    logging.getLogger("tillkeeper").setLevel(logging.INFO)

    result = plans[name](get_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=60)


def _build_parser(plans: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillkeeper", description="Run a report or job."
    )
    commands = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in plans.items():
        about = inspect.getdoc(plan)
        command = commands.add_parser(
            name, help=about.splitlines()[0], description=about
        )
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
        for parameter in list(inspect.signature(plan).parameters.values())[2:]:
            command.add_argument(
                "--" + parameter.name.replace("_", "-"), **_option_kwargs(parameter)
            )
    return parser


def _option_kwargs(parameter: inspect.Parameter) -> dict:
    """The settings of the option that stands for a plan's parameter."""
    kind, *others = typing.get_args(parameter.annotation) or [parameter.annotation]
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    option = {"type": _make_type_converter(kind, type(None) in others)}
    if Ellipsis in others:
        option["nargs"] = "+"
    if parameter.default is parameter.empty or parameter.name in ALWAYS_REQUIRED:
        return option | {"required": True}
    shown = (
        " ".join(map(str, parameter.default))
        if Ellipsis in others
        else parameter.default
    )
    return option | {"default": parameter.default, "help": f"default: {shown}"}


def _make_type_converter(kind: type, allows_none: bool) -> Callable[[str], object]:
    def read(text: str) -> object:
        if allows_none and text == "None":
            return None
        try:
            return kind.fromisoformat(text) if kind in (date, datetime) else kind(text)
        except InvalidOperation as error:
            raise ValueError(text) from error

    read.__name__ = "number" if kind is Decimal else kind.__name__
    return read
