"""Command-line interface. Each named query and job is a subcommand with options for its parameters."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from daybars.analysis import Analysis, discover_queries, get_query_parameters
from daybars.conventions import SCHEMES
from daybars.period import parse_day
from daybars.plans import bucketing, exchange
from daybars.session import build_session
from daybars.sources.csv_tables import write_csv
from daybars.sources.database import BarDatabase

# Maps each query parameter to its CLI options.
OPTIONS = {
    "window": {
        "--start": {"help": "yyyyMMdd or yyyy-MM-dd; default: 30 days before the end"},
        "--end": {"help": "yyyyMMdd or yyyy-MM-dd; default: today"},
    },
    "day": {
        "--day": {
            "type": parse_day,
            "default": "",
            "help": "yyyyMMdd or yyyy-MM-dd; default: today",
        }
    },
    "since": {
        "--since": {
            "type": parse_day,
            "help": "report on the days after this one; default: the start",
        }
    },
    "train_until": {
        "--train-until": {
            "type": parse_day,
            "required": True,
            "help": "last day to learn from",
        }
    },
    "cut_off": {
        "--cut-off": {
            "type": datetime.fromisoformat,
            "required": True,
            "help": "such as 2020-11-17T16:00Z",
        }
    },
    "sector": {"--sector": {"required": True, "help": "a sector's label"}},
    "sectors": {
        "--sectors": {
            "nargs": "+",
            "help": "the industries to show as columns; default: all",
        }
    },
    "symbols": {
        "--symbols": {"nargs": "*", "help": "the symbols to cover; default: all"}
    },
    "folder": {
        "--folder": {"help": "read CSV files from this folder instead of their table"}
    },
    "workspace": {
        "--workspace": {
            "required": True,
            "help": "where results are stored and resumed from",
        }
    },
    "packed": {
        "--packed": {"action": "store_true", "help": "pack new shards into Parquet"}
    },
    "merged": {
        "--merged": {
            "action": "store_true",
            "help": "work on the workspace's merged quotes",
        }
    },
    "files_per_batch": {
        "--files-per-batch": {"type": int, "help": "input files per micro-batch"}
    },
    "group_size": {"--group-size": {"type": int, "help": "symbols per group"}},
    "min_score": {
        "--min-score": {
            "type": float,
            "help": "least score to report; 0 ranks all bars",
        }
    },
    "database": {
        "--jdbc-url": {"help": "default: an in-memory database that ends with the run"},
        "--jdbc-table": {"default": BarDatabase.table, "help": "default: %(default)s"},
        "--jdbc-properties": {
            "type": Path,
            "help": "JSON file of connection properties, such as the login",
        },
        "--jdbc-text-width": {
            "type": int,
            "default": BarDatabase.text_width,
            "help": "longest text to store",
        },
    },
}

WRITERS = {
    "csv": write_csv,
    "json": lambda df, path: df.write.json(path),
    "parquet": lambda df, path: df.write.parquet(path),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with subcommands for each named query and the three jobs that return no rows."""
    parser = argparse.ArgumentParser(
        prog="daybars", description="Daily share analytics on Apache Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for name, query in discover_queries().items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        for parameter in get_query_parameters(query):
            for flag, settings in OPTIONS[parameter].items():
                subparser.add_argument(flag, **settings)
        subparser.add_argument(
            "--output",
            help="new folder for the whole result; default: show its first rows",
        )
        subparser.add_argument("--format", choices=WRITERS, default="csv")
        subparser.add_argument(
            "--sorted",
            action="store_true",
            help="sort the output by its columns in turn",
        )
        subparser.set_defaults(run=partial(_run_query, name))

    subparser = subparsers.add_parser(
        "import_csv", help="Turn merged-quote and list CSV files into input tables."
    )
    subparser.add_argument("data_dir", help="folder for the new tables")
    for kind in ("quotes", *SCHEMES):
        subparser.add_argument(f"--{kind}", metavar="CSV")
    subparser.set_defaults(run=_import_csv)

    subparser = subparsers.add_parser(
        "export_merged_csv", help="Write a workspace's merged quotes as CSV."
    )
    subparser.add_argument("workspace")
    subparser.add_argument("output", help="new folder for the CSV parts")
    subparser.set_defaults(
        run=lambda spark, args: exchange.export_merged_csv(
            spark, args.workspace, args.output
        )
    )

    subparser = subparsers.add_parser(
        "store_current_bars", help="Save the current bars, bucketed by symbol."
    )
    subparser.add_argument("data_dir", help="folder of the input tables")
    subparser.add_argument("table", help="name of the new catalog table")
    subparser.add_argument("--buckets", type=int, required=True)
    subparser.set_defaults(
        run=lambda spark, args: bucketing.store_current_bars(
            spark, args.data_dir, args.table, args.buckets
        )
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On missing input or an invalid argument, print a one-line error and exit with status 1."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"daybars: {error}\n")


def _run_query(name: str, spark: SparkSession, args: argparse.Namespace) -> None:
    analysis = Analysis(
        spark, args.data_dir, getattr(args, "start", None), getattr(args, "end", None)
    )
    query_args = {
        key: _resolve_argument(key, spark, args)
        for key in get_query_parameters(discover_queries()[name])
        if key != "window"
    }
    result = analysis.run(
        name, **{key: value for key, value in query_args.items() if value is not None}
    )
    if args.sorted or not args.output:
        result = result.orderBy(result.columns)
    if args.output:
        WRITERS[args.format](result, args.output)
    else:
        result.show(40, truncate=60)


def _resolve_argument(
    name: str, spark: SparkSession, args: argparse.Namespace
) -> object:
    """Resolve a query parameter from the CLI options, or return None to use the query's default."""
    if name == "database":
        properties = (
            json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
        )
        database = BarDatabase(
            spark,
            args.jdbc_url,
            args.jdbc_table,
            properties,
            text_width=args.jdbc_text_width,
        )
        return database if args.jdbc_url else None
    if name == "symbols" and args.symbols is not None:
        return spark.createDataFrame(
            [(symbol,) for symbol in args.symbols], "symbol string"
        )
    return getattr(args, name)


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = {
        kind: path for kind in ("quotes", *SCHEMES) if (path := getattr(args, kind))
    }
    if not paths:
        raise ValueError("name at least one CSV file to import")
    exchange.import_csv(spark, paths, args.data_dir)
