"""Command-line interface: ``python -m recordsync``, or ``spark-submit`` with ``recordsync/__main__.py``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from recordsync import jobs
from recordsync.connector import Connector
from recordsync.operators.batches import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_OPERATION,
    OPERATIONS,
    validate_load_args,
)
from recordsync.operators.export import export_objects
from recordsync.operators.extract import extract
from recordsync.operators.table_load import TableLoader
from recordsync.plans.ranges import DEFAULT_NUM_RANGES, SPLIT_STRATEGIES
from recordsync.session import build_session
from recordsync.sources.buckets import DEFAULT_BUCKET_RECORDS
from recordsync.sources.client import DEFAULT_CONCURRENCY
from recordsync.sources.data_folder import DataFolder
from recordsync.sources.table import Table

_PREVIEW_ROWS = 20


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`recordsync.jobs` that take a ``spark`` parameter, keyed by name."""
    modules = [
        importlib.import_module(f"{jobs.__name__}.{info.name}")
        for info in pkgutil.iter_modules(jobs.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        table = Table(result.sparkSession, folder)
        table.replace(result)
        print(*table.paths())
    else:
        result.show(_PREVIEW_ROWS)


def _open_data_folder(spark: SparkSession, args: argparse.Namespace) -> DataFolder:
    return DataFolder(spark, args.data, dict(args.table))


def _connector(spark: SparkSession, args: argparse.Namespace) -> Connector:
    return Connector(spark, args.connect, args.concurrency)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    common_args = {
        "data_dir": args.data,
        "out_dir": args.out,
        "csv_dir": args.csv,
        "connect": args.connect,
    }
    parameters = inspect.signature(job).parameters
    for name, value in common_args.items():
        if (
            value is None
            and name in parameters
            and parameters[name].default is inspect.Parameter.empty
        ):
            raise ValueError(f"{args.job} needs --{name.removesuffix('_dir')}")
    job_kwargs = {
        name: value for name, value in common_args.items() if name in parameters
    }
    extra_params = [
        name for name in parameters if name != "spark" and name not in common_args
    ]
    for name, text in args.set:
        if name not in extra_params:
            raise ValueError(
                f"{args.job} has no parameter {name!r}; it has {', '.join(extra_params) or 'none'}"
            )
        job_kwargs[name] = _parse_typed_value(text, parameters[name].annotation)
    _write_or_show(job(spark, **job_kwargs), args.result)


def _parse_typed_value(text: str, annotation):
    """Parse text as a job parameter's annotated type. Naive datetimes are treated as UTC."""
    target_type = (get_args(annotation) or (annotation,))[0]
    if target_type is bool:
        if text.lower() not in ("true", "false"):
            raise ValueError(f"Expected true or false, not {text!r}")
        return text.lower() == "true"
    value = (
        target_type.fromisoformat(text)
        if issubclass(target_type, date)
        else target_type(text)
    )
    return (
        value.replace(tzinfo=value.tzinfo or timezone.utc)
        if isinstance(value, datetime)
        else value
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    extract_args = (args.fields, args.where, args.partition_field, args.num_ranges)
    if not args.connect:
        records = extract(
            _open_data_folder(spark, args).records(args.object),
            *extract_args,
            args.split,
        )
    elif args.split in ("auto", "balanced"):
        balance = args.split == "balanced"
        records = _connector(spark, args).extract(
            args.object, *extract_args, balance=balance, folder=args.pages
        )
    else:
        raise ValueError("With --connect the split is auto or balanced")
    _write_or_show(records, args.out)


def _mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    mirror_df = _connector(spark, args).mirror(
        args.object, args.fields, args.out, args.partition_field, args.num_ranges
    )
    print(json.dumps(dict(mirror_df.groupBy("action").count().collect())))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        export_objects(_open_data_folder(spark, args), args.objects, args.out), None
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    if not args.connect:
        _write_or_show(
            _open_data_folder(spark, args).query(args.text, dict(args.parameter)),
            args.out,
        )
    elif args.parameter:
        raise ValueError(
            "With --connect the text is sent unchanged, so it cannot have parameters"
        )
    else:
        _write_or_show(_connector(spark, args).query(args.text), args.out)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    validate_load_args(args.operation, args.batch_size)
    input_df = spark.read.parquet(args.input)
    order_by = args.order_by
    if args.connect:
        loader = _connector(spark, args)
        if args.fields:
            input_df = extract(
                input_df, [*args.fields, order_by] if order_by else args.fields
            )
        options = {
            "order_by": order_by,
            "parent_field": args.parent_field,
            "folder": args.out,
        }
        options |= {"consecutive": args.consecutive, "lanes": args.lanes}
        report = loader.load(
            args.object, input_df, args.operation, args.batch_size, **options
        )
    elif args.parent_field:
        raise ValueError(
            "A table has no locks to wait for, so --parent-field needs --connect"
        )
    else:
        loader = TableLoader(
            _open_data_folder(spark, args).records(args.object),
            args.out,
            bucket_records=args.bucket_records,
        )
        report = loader.load(
            input_df,
            args.operation,
            args.batch_size,
            order_by=order_by,
            fields=args.fields,
            source_name=args.input,
        )
    print(json.dumps({"attempt": report.attempt, **report.counts()}))
    while report.failed_records and report.attempt <= args.retries:
        report = loader.retry(report)
        print(json.dumps({"attempt": report.attempt, **report.counts()}))


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _function(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_key_value_option(
    parser: argparse.ArgumentParser, option: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        option,
        type=_name_and_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _add_connect_option(parser, required: bool = False) -> None:
    help_text = "function that returns a logged-in client"
    parser.add_argument(
        "--connect",
        type=_function,
        required=required,
        metavar="MODULE:FUNCTION",
        help=help_text,
    )


def _add_concurrency_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--concurrency",
        type=int,
        default=DEFAULT_CONCURRENCY,
        help="most sessions at once",
    )


def _add_range_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--partition-field", help="field on which to split the extract")
    parser.add_argument("--num-ranges", type=int, default=DEFAULT_NUM_RANGES)


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of input tables")
    _add_connect_option(source_group)
    _add_key_value_option(
        parser,
        "--table",
        "OBJECT=TABLE",
        "the table of a further object in the data folder",
    )
    _add_concurrency_option(parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="recordsync", description="Extract and load business records with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    def add_command(
        name: str, handler: Callable, help_text: str, needs_out: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.add_argument("--out", required=needs_out, help="folder to write to")
        sub.set_defaults(handler=handler)
        return sub

    sub = add_command("run", _run, "run a ready-made job")
    sub.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    sub.add_argument("--data", help="folder of input tables")
    sub.add_argument(
        "--result",
        help="folder for the job's returned table, which is otherwise previewed",
    )
    sub.add_argument("--csv", help="folder of delivered CSV files")
    _add_connect_option(sub)
    _add_key_value_option(
        sub,
        "--set",
        "NAME=VALUE",
        "a further parameter of the job, such as batch_size=200",
    )

    sub = add_command("extract", _extract, "extract one object, whole or in ranges")
    _add_source_options(sub)
    sub.add_argument("object")
    sub.add_argument("--fields", nargs="+")
    sub.add_argument(
        "--where",
        help="a predicate in Spark SQL or, with --connect, in the service's language",
    )
    _add_range_options(sub)
    sub.add_argument("--split", choices=SPLIT_STRATEGIES, default="auto")
    sub.add_argument(
        "--pages",
        help="folder for the service's pages; that of a stopped extract finishes it",
    )

    sub = add_command(
        "mirror",
        _mirror,
        "update a local copy of an object with the service's changes",
        needs_out=True,
    )
    sub.add_argument("object")
    sub.add_argument("--fields", nargs="+", required=True)
    _add_connect_option(sub, required=True)
    _add_concurrency_option(sub)
    _add_range_options(sub)

    sub = add_command(
        "export", _export, "export whole objects and write a manifest", needs_out=True
    )
    sub.add_argument("objects", nargs="+")
    sub.add_argument("--data", required=True, help="folder of input tables")
    _add_key_value_option(
        sub,
        "--table",
        "OBJECT=TABLE",
        "the table of a further object in the data folder",
    )

    sub = add_command(
        "query",
        _query,
        "run Spark SQL over the objects, or send a query to the service",
    )
    _add_source_options(sub)
    sub.add_argument("text")
    _add_key_value_option(
        sub, "--parameter", "NAME=VALUE", "the value of :NAME in the text"
    )

    sub = add_command(
        "load",
        _load,
        "load Parquet rows into an object's table or the service",
        needs_out=True,
    )
    _add_source_options(sub)
    sub.add_argument("object")
    sub.add_argument("input", help="Parquet file or folder of rows")
    sub.add_argument("--operation", choices=OPERATIONS, default=DEFAULT_OPERATION)
    sub.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    sub.add_argument("--order-by", help="integer column that orders the rows")
    sub.add_argument("--fields", nargs="+", help="columns to supply; by default all")
    sub.add_argument(
        "--bucket-records",
        type=int,
        default=DEFAULT_BUCKET_RECORDS,
        help="size of a table's buckets",
    )
    sub.add_argument(
        "--consecutive",
        action="store_true",
        help="send plain slices of the input, in waves",
    )
    sub.add_argument(
        "--lanes", type=int, help="sessions that share the records with several rows"
    )
    sub.add_argument(
        "--parent-field",
        help="field whose equal values are batched together, such as AccountId",
    )
    sub.add_argument(
        "--retries", type=int, default=0, help="how often to load the failed rows again"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        jobs_by_name = discover_jobs()
        for name, job in sorted(jobs_by_name.items()):
            print(
                name.ljust(max(map(len, jobs_by_name))),
                inspect.getdoc(job).splitlines()[0],
            )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("recordsync").setLevel(logging.INFO)
    try:
        args.handler(build_session(), args)
    except ValueError as error:
        parser.error(str(error))
