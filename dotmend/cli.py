"""Command-line interface: ``python -m dotmend <job> <source> [options]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.errors import AnalysisException

from dotmend.functions.locations import build_mount_resolver
from dotmend.jobs import JOBS
from dotmend.operators.selection import JobScope
from dotmend.options import RepairOptions
from dotmend.session import build_session
from dotmend.sources.database import Database
from dotmend.sources.exports import EXPORT_FORMATS


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"expected two parts joined by '=', not {text!r}"
        )
    return key, value


def _parse_job_key(text: str) -> tuple[int, int]:
    workspace_id, _, job_id = text.partition(":")
    return int(workspace_id), int(job_id)


def _pairs(metavar: str, help_text: str) -> dict:
    return {
        "type": _parse_key_value,
        "action": "append",
        "metavar": metavar,
        "help": f"{help_text}; repeatable",
    }


# Maps each job parameter to the CLI flags that set it.
_FLAGS: dict[str, dict[str, dict]] = {
    "target": {"--target": {"required": True, "help": "the folder to publish to"}},
    "other": {"other": {"help": "the folder to compare with"}},
    "options": {
        "--all-types": {
            "action": "store_true",
            "help": "repair files that are not images too",
        },
        "--on-unknown": {
            "choices": ["dot", "keep"],
            "help": "what a file of unknown type gets",
        },
        "--max-name-length": {"type": int, "help": "in UTF-16 units"},
        "--signature": _pairs("HEX=EXTENSION", "a further signature"),
        "--mount": _pairs(
            "SHARE=FOLDER", "open real files, with this share mounted here"
        ),
    },
    "scope": {
        "--workspaces": {
            "type": int,
            "nargs": "+",
            "help": "serve the jobs of these tenants",
        },
        "--jobs": {
            "type": _parse_job_key,
            "nargs": "+",
            "help": "serve these, each as WORKSPACE:JOB",
        },
    },
    "pace": {
        "--files-per-step": {"type": int, "help": "the most input files in one step"},
        "--every": {
            "help": "keep running, and look for new files this often, as in '5 minutes'"
        },
    },
    "database": {
        "--url": {"required": True, "help": "the JDBC address"},
        "--properties": {"type": Path, "help": "a JSON file of connection properties"},
        "--connections": {
            "type": int,
            "help": "the most tasks that use the database at once",
        },
        "--name-type": {"help": "the SQL type of file names in the change table"},
    },
    "conditions": {"--condition": _pairs("NAME=SQL", "a named condition on documents")},
    "catalog_table": {"--catalog-table": {"help": "the table to read"}},
    "change_table": {"--change-table": {"help": "the table to add renames to"}},
    "workspace_ids": {
        "--workspace-ids": {"type": int, "nargs": "+", "help": "tenants to repair"}
    },
    "format": {
        "--format": {"choices": EXPORT_FORMATS, "help": "of the exported files"}
    },
    "now": {
        "--now": {"type": datetime.fromisoformat, "help": "the time to stamp jobs with"}
    },
    "training_end": {
        "--training-end": {"type": datetime.fromisoformat, "help": "a UTC time"}
    },
    "retrain": {"--retrain": {"action": "store_true", "help": "ignore a saved model"}},
    "batch_size": {"--batch-size": {"type": int, "help": "files per batch of a job"}},
    "min_length": {"--min-length": {"type": int, "help": "the shortest run to report"}},
    "min_examples": {
        "--min-examples": {"type": int, "help": "named files behind a signature"}
    },
    "places": {"--places": {"type": int, "help": "signatures to rank per workspace"}},
    "draws": {"--draws": {"type": int, "help": "rows to draw from each group"}},
    "chance": {"--chance": {"type": float, "help": "of each file to enter the sample"}},
    "seed": {"--seed": {"type": int, "help": "the same seed gives the same draws"}},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or save it as Parquet."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = JOBS[args["job"]]
    try:
        job_kwargs = build_job_kwargs(job, args)
        result = job(build_session(), args["source"], **job_kwargs)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog} {args['job']}: {error}\n")
    if "save" in args:
        result.write.parquet(args["save"])
    else:
        result.show(args["rows"], truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and flags for the job's parameters."""
    parser = argparse.ArgumentParser(
        "dotmend",
        description="Restore the missing file-name extensions of a file catalog.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("source", help="the folder to read from")
        for parameter in _get_job_parameters(job):
            for flag, settings in _FLAGS[parameter.name].items():
                subparser.add_argument(flag, **settings)
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to show"
        )
        subparser.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def build_job_kwargs(job: Callable, args: dict) -> dict:
    """Build a job's keyword arguments from CLI arguments; unset parameters keep their defaults."""
    kwargs = {}
    for parameter in _get_job_parameters(job):
        match parameter.name:
            case "options":
                kwargs["options"] = _build_repair_options(parameter.default, args)
            case "pace":
                pace_overrides = _select_keys(args, "files_per_step", "every")
                kwargs["pace"] = replace(parameter.default, **pace_overrides)
            case "database":
                properties_json = (
                    args["properties"].read_text() if "properties" in args else "{}"
                )
                settings = _select_keys(args, "connections", "name_type")
                kwargs["database"] = Database(
                    args["url"], json.loads(properties_json), **settings
                )
            case "scope" if scope_filters := _select_keys(args, "workspaces", "jobs"):
                kwargs["scope"] = JobScope(**scope_filters)
            case "conditions" if "condition" in args:
                kwargs["conditions"] = dict(args["condition"])
            case name:
                kwargs |= _select_keys(args, name)
    return kwargs


def _build_repair_options(default: RepairOptions, args: dict) -> RepairOptions:
    return replace(
        default,
        images_only="all_types" not in args,
        signatures={**default.signatures, **dict(args.get("signature", []))},
        locate=build_mount_resolver(dict(args["mount"])) if "mount" in args else None,
        **_select_keys(args, "on_unknown", "max_name_length"),
    )


def _select_keys(args: dict, *names: str) -> dict:
    return {name: args[name] for name in names if name in args}
