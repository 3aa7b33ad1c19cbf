"""CLI entry point. Each command's arguments, options and help text come from its signature and docstring."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import Field, fields, is_dataclass, replace
from itertools import permutations
from typing import get_args

from pyspark.sql import SparkSession

from repurchase import storage
from repurchase.cli import batch, locations, streams
from repurchase.errors import JobError, SettingsError
from repurchase.session import build_session

log = logging.getLogger(__name__)

_EXIT_INTERRUPTED = 130


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own SparkSession and return the exit code."""
    args = build_parser().parse_args(argv)
    _configure_logging(args.log_file)
    spark = build_session(
        f"repurchase {args.command_name}", args.master, dict(args.conf)
    )
    try:
        run_command(spark, args)
    except JobError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    except KeyboardInterrupt:
        log.warning("Stopped by the user.")
        return _EXIT_INTERRUPTED
    finally:
        spark.stop()
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="repurchase",
        description="Purchase-cycle analytics on Spark.",
        epilog=locations.HELP,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--log-file", help="a file that gets the log besides the console"
    )
    subparsers = parser.add_subparsers(
        dest="command_name", metavar="COMMAND", required=True
    )
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        _add_command_arguments(
            subparsers.add_parser(
                name, help=summary, description=description, epilog=locations.HELP
            ),
            command,
        )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, rejecting destinations that contain the working directory or another path argument."""
    kwargs = {
        parameter.name: _resolve_argument(parameter, args)
        for parameter in _get_command_parameters(args.command)
    }
    paths = [
        value
        for value in kwargs.values()
        if isinstance(value, str) and not isinstance(value, locations.Name)
    ]
    for path, other_path in permutations([*paths, os.getcwd()], 2):
        if isinstance(path, locations.Destination) and storage.contains_path(
            path, other_path
        ):
            raise SettingsError(f"Replacing {path} would destroy {other_path}.")
    args.command(spark, **kwargs)


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add required parameters as positional arguments and the rest as options, expanding dataclasses by field."""
    parser.set_defaults(command=command)
    for parameter in _get_command_parameters(command):
        if parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name,
                type=parameter.annotation,
                metavar=parameter.name.upper(),
            )
        elif is_dataclass(parameter.default):
            for field in _get_option_fields(parameter.default):
                default = getattr(parameter.default, field.name)
                _add_option(
                    parser, field.name, field.type, default, field.metadata["help"]
                )
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    type_hint: type,
    default: object,
    text: str = "",
) -> None:
    option = "--" + name.replace("_", "-")
    value_type = next(iter(get_args(type_hint)), type_hint)
    if value_type is bool:
        parser.add_argument(option, action="store_true", help=text)
    else:
        text = text if default is None else f"{text} (default: {default})"
        parser.add_argument(option, type=value_type, default=default, help=text)


def _resolve_argument(parameter: inspect.Parameter, args: argparse.Namespace) -> object:
    if not is_dataclass(parameter.default):
        return getattr(args, parameter.name)
    overrides = {
        field.name: getattr(args, field.name)
        for field in _get_option_fields(parameter.default)
    }
    return replace(parameter.default, **overrides)


def _get_option_fields(settings: object) -> list[Field]:
    return [field for field in fields(settings) if "help" in field.metadata]


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return the command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(command).parameters.values())[1:]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _configure_logging(log_file: str | None) -> None:
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(log_file, encoding="utf-8")] if log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("repurchase").setLevel(logging.INFO)
