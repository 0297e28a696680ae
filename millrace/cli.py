"""Command-line interface: ``python -m millrace COMMAND [--config FILE] [--SETTING VALUE ...]``.

A command's settings are its function's keyword-only parameters. Flags override the optional TOML
config file, which overrides the defaults.
"""

import argparse
import inspect
import json
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from millrace.commands import COMMANDS
from millrace.commands.site import Site
from millrace.session import get_or_create_session

# argparse options for types whose constructor can't parse the flag's string value.
_FLAG_KINDS = {
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": datetime.fromisoformat},
    dict: {"type": json.loads, "help": "a JSON object; default: empty"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save its result, if any."""
    parser = build_parser()
    flags = vars(parser.parse_args(argv))
    name, config_path, num_rows, output_path = (
        flags.pop(key) for key in ("command", "config", "show", "save")
    )
    command = COMMANDS[name]
    try:
        context_settings, command_settings = resolve_settings(
            command, load_config(config_path) | flags
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    result = command(
        Site(get_or_create_session(f"millrace {name}"), **context_settings),
        **command_settings,
    )
    if result is None:
        return
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point and one flag per setting."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Spark jobs for message topics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "--config", metavar="FILE", help="a TOML file with settings"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result here instead"
        )
        for param in (*_keyword_only_params(command), *_keyword_only_params(Site)):
            _add_flag(subparser, param)
    return parser


def load_config(path: str | None) -> dict[str, Any]:
    """Load settings from a TOML file whose keys match the flag names."""
    settings = tomllib.loads(Path(path).read_text("utf-8")) if path else {}
    return {name.replace("-", "_"): value for name, value in settings.items()}


def resolve_settings(command: Callable, settings: dict[str, Any]) -> tuple[dict, dict]:
    """Validate settings and split them into ``Site`` and command keyword arguments."""
    params = {
        param.name: param
        for param in (*_keyword_only_params(Site), *_keyword_only_params(command))
    }
    for name, value in settings.items():
        if name not in params:
            raise ValueError(f"unknown setting {_flag_name(name)}")
        if not isinstance(value, params[name].annotation):
            raise ValueError(
                f"{_flag_name(name)} must be of type {params[name].annotation.__name__}"
            )
        if isinstance(value, datetime) and value.tzinfo is None:
            raise ValueError(
                f"{_flag_name(name)} needs a time zone, as in 2025-03-12T00:00:00Z"
            )
    for name, param in params.items():
        if param.default is param.empty and name not in settings:
            raise ValueError(f"{_flag_name(name)} is required")
    context_settings = {
        p.name: settings[p.name]
        for p in _keyword_only_params(Site)
        if p.name in settings
    }
    return context_settings, {
        name: value for name, value in settings.items() if name not in context_settings
    }


def _add_flag(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    help_text = (
        "required" if param.default is param.empty else f"default: {param.default!r}"
    )
    options = {"help": help_text} | _FLAG_KINDS.get(
        param.annotation, {"type": param.annotation}
    )
    parser.add_argument(_flag_name(param.name), default=argparse.SUPPRESS, **options)


def _keyword_only_params(target: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(target).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _flag_name(name: str) -> str:
    return "--" + name.replace("_", "-")
