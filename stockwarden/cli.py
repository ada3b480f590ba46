"""The `stockwarden` CLI. Each function in `COMMANDS` is a subcommand of the same name.

`_OPTIONS` maps each function parameter to the command-line options that supply it.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from stockwarden import commands
from stockwarden.named_queries import get_named_queries
from stockwarden.quality.delivery import Delivery
from stockwarden.quality.preflight import IntegrityError
from stockwarden.run import Run
from stockwarden.sources.csv_files import MissingColumns
from stockwarden.sources.files import child
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import INVENTORY
from stockwarden.sources.scratch import scratch_space

log = logging.getLogger(__name__)

COMMANDS = (
    commands.prepare,
    commands.load_exports,
    commands.check,
    commands.load,
    commands.record_history,
    commands.load_new,
    commands.upsert_inventory,
    commands.upsert_products,
    commands.replay,
    commands.compact,
    commands.reconcile,
    commands.monitor,
    commands.drill,
    commands.publish,
    commands.dashboards,
    commands.stream,
    commands.query,
)

_ZONE_FOLDERS = {"curated": "curated", "quarantine": "quarantine", "results": "quality"}


def _query_option(text: str) -> tuple[str, int | float | date]:
    name, _, value = text.partition("=")
    if "." in value:
        return name, float(value)
    return name, int(value) if value.isdigit() else date.fromisoformat(value)


_OPTIONS: dict[str, dict[str, dict]] = {
    "spark": {},
    "delivery": {
        "--input": {
            "required": True,
            "help": "folder of the <table>.csv or <table>.parquet files",
        },
        "--format": {
            "choices": ("csv", "parquet"),
            "default": "csv",
            "help": "default: csv",
        },
        "--inventory-file": {
            "help": "file in the input folder to take the stock reports from"
        },
    },
    "lake": {
        "--lake": {
            "help": "folder of the zones that are not given a path of their own"
        },
        **{
            f"--{zone}": {"help": f"default: LAKE/{name}"}
            for zone, name in _ZONE_FOLDERS.items()
        },
    },
    "run": {
        "--run-id": {
            "required": True,
            "help": "stamped on written rows; keep it for a retry",
        }
    },
    "exports": {
        "--exports": {
            "required": True,
            "help": "the tills' CSV files: a folder or glob",
        }
    },
    "output": {"--output": {"required": True, "help": "folder to write to"}},
    "increments": {
        "--increments": {"type": int, "default": 1, "help": "steps to catch up in"}
    },
    "feeds": {
        "--feeds": {
            "choices": tuple(commands.INCREMENTAL_FEEDS),
            "default": "inventory",
            "help": "orders come with their shipments; default: inventory",
        }
    },
    "target_mib": {
        "--target-mib": {"type": int, "default": 128, "help": "file size to aim at"}
    },
    "run_day": {
        "--run-day": {"type": date.fromisoformat, "required": True, "help": "today"}
    },
    "rate": {
        "--rate": {"type": float, "default": 0.02, "help": "share of the rows to spoil"}
    },
    "seed": {
        "--seed": {"type": int, "default": 0, "help": "decides which rows are drawn"}
    },
    "prefix": {
        "--prefix": {"default": "retail", "help": "start of the two database names"}
    },
    "as_of": {
        "--as-of": {
            "type": date.fromisoformat,
            "help": "fixed day to judge freshness by",
        }
    },
    "job": {"job": {"choices": tuple(commands.STREAM_JOBS)}},
    "landing": {
        "--landing": {"required": True, "help": "folder of the <table>.parquet folders"}
    },
    "checkpoint": {
        "--checkpoint": {"required": True, "help": "shared folder for the job's state"}
    },
    "every": {"--every": {"help": "keep running, at an interval such as '1 minute'"}},
    "files_per_batch": {
        "--files-per-batch": {"type": int, "help": "most files in one batch"}
    },
    "name": {
        "name": {
            "choices": tuple(get_named_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        }
    },
    "data": {
        "--data": {
            "required": True,
            "help": "folder of raw Parquet feeds, or of a lake",
        }
    },
    "save_to": {
        "--save-to": {"help": "folder for the whole result; must not exist yet"}
    },
    "options": {
        "--with": {
            "dest": "options",
            "type": _query_option,
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "a parameter of the query, such as last_day=2024-06-30",
        }
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "stockwarden", description="A retail inventory lake on Spark."
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters:
            for flag, settings in _OPTIONS[parameter].items():
                subparser.add_argument(flag, **settings)
    return parser


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        "lake" in args
        and not args.lake
        and not all(vars(args)[zone] for zone in _ZONE_FOLDERS)
    ):
        parser.error("give --lake, or all of --curated, --quarantine and --results")
    return args


def _delivery(spark: SparkSession, args: argparse.Namespace) -> Delivery:
    inventory_file = args.inventory_file or f"{INVENTORY.name}.{args.format}"
    if args.format == "parquet":
        return Delivery.from_parquet(
            spark, args.input, inventory_file.removesuffix(".parquet")
        )
    return Delivery.from_csv(spark, args.input, inventory_file)


def _lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    zones = _ZONE_FOLDERS.items()
    return Lake(
        spark, *(vars(args)[zone] or child(args.lake, name) for zone, name in zones)
    )


_BUILDERS: dict[str, Callable[[SparkSession, argparse.Namespace], object]] = {
    "spark": lambda spark, _args: spark,
    "delivery": _delivery,
    "lake": _lake,
    "run": lambda _spark, args: Run(args.run_id),
}


def run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit code, which is 1 if data validation fails."""
    kwargs = {
        name: _BUILDERS[name](spark, args) if name in _BUILDERS else vars(args)[name]
        for name in inspect.signature(args.command).parameters
    }
    try:
        args.command(**kwargs)
    except (IntegrityError, MissingColumns) as exc:
        log.error("%s", exc)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a SparkSession built from the standard Spark configuration."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockwarden").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("stockwarden").config(
        "spark.ui.enabled", args.spark_ui
    )
    with builder.getOrCreate() as spark, scratch_space(spark):
        return run_command(spark, args)
