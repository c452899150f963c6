"""Turn a retailer's stock tables into a web shop feed, and audit and analyse them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockfeed import learning, streaming
from stockfeed.config import DbaseOptions, FeedConfig
from stockfeed.plans import (
    barcodes,
    catalogue,
    changes,
    dbase,
    descriptions,
    directory,
    enquiries,
    estimates,
    feed_audits,
    feeds,
    listing,
    stages,
    stock_reports,
)
from stockfeed.plans.cutover import check_cutover
from stockfeed.plans.feed_job import FeedRun, Outcome, run_feed_job
from stockfeed.session import build_session
from stockfeed.sinks.tables import publish_table
from stockfeed.sources.exports import read_export_files
from stockfeed.sources.tables import Tables, read_table
from stockfeed.streaming.refresh import PAUSE_SECONDS

_JOB_MODULES = (
    *(feeds, feed_audits, listing, dbase, descriptions, catalogue, barcodes, changes),
    *(enquiries, stock_reports, estimates, streaming, learning, stages),
)

# argparse keyword arguments for each parameter type.
_OPTION_STYLES = {
    bool: {"action": "store_true"},
    float: {"type": float},
    int: {"type": int},
    int | None: {"type": int},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence: {"nargs": "*"},
    Sequence[int]: {"type": int, "nargs": "+"},
    tuple[str, ...]: {"nargs": "+"},
    tuple[int, ...]: {"type": int, "nargs": "*"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command in (_publish_once, _publish_continuously) and (
        error := _validate_source(options)
    ):
        parser.error(error)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockfeed").setLevel(logging.INFO)
    return options.command(SparkSession.getActiveSession() or build_session(), options)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockfeed", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    dbase_args = argparse.ArgumentParser(add_help=False)
    _add_dataclass_options(dbase_args, DbaseOptions)
    stock_args = argparse.ArgumentParser(add_help=False, parents=[dbase_args])
    stock_args.add_argument(
        "--stock-dir", required=True, help="the stock system's dBASE directory"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output-dir", required=True, help="where the results live"
    )
    publish_args = argparse.ArgumentParser(
        add_help=False, parents=[output_args, dbase_args]
    )
    source = publish_args.add_mutually_exclusive_group(required=True)
    source.add_argument("--data-dir", help="the folder of the input tables")
    source.add_argument(
        "--stock-dir", help="the stock system's dBASE directory, instead"
    )
    publish_args.add_argument(
        "--exports-dir", help="the folder in which the shop's exports land"
    )
    _add_dataclass_options(publish_args, FeedConfig)

    feed = commands.add_parser(
        "feed", parents=[publish_args], help="publish the feed once"
    )
    feed.add_argument("--run-date", default=date.today(), **_OPTION_STYLES[date])
    feed.add_argument(
        "--dbase-dir", help="take four tables from a folder of dBASE files for each"
    )
    feed.set_defaults(command=_publish_once)

    refresh = commands.add_parser(
        "refresh", parents=[publish_args], help="keep the feed up to date"
    )
    refresh.add_argument(
        "--pause", type=float, default=PAUSE_SECONDS, metavar="SECONDS"
    )
    refresh.set_defaults(command=_publish_continuously)

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        summary = handler.__doc__[0].lower() + handler.__doc__[1:].rstrip(".")
        subparser = commands.add_parser(name, parents=parents, help=summary)
        subparser.set_defaults(command=handler)
        return subparser

    migrate = add_command("migrate", _migrate, stock_args, output_args)
    migrate.add_argument(
        "--by-branch", action="store_true", help="partition the stock by branch"
    )
    preview = add_command("code-pages", _preview_code_pages, stock_args)
    _add_option(preview, "candidates", Sequence[int], directory.CANDIDATE_CODE_PAGES)
    import_table = add_command("import-table", _import_table, dbase_args, output_args)
    import_table.add_argument("--file", required=True, help="the table's .dbf file")
    intake = add_command("intake", _ingest_exports, table_args, output_args)
    intake.add_argument(
        "--exports-dir", required=True, help="the folder of the shop's exports"
    )
    cutover = add_command("cutover", _check_cutover, table_args, output_args)
    cutover.add_argument(
        "--old-dir", required=True, help="the folder of the old job's feed files"
    )
    _add_dataclass_options(cutover, FeedConfig)
    capture = add_command("capture", _capture_changes, output_args)
    capture.add_argument(
        "--old-dir", required=True, help="the folder of the earlier tables"
    )
    capture.add_argument(
        "--new-dir", required=True, help="the folder of the later tables"
    )

    run = commands.add_parser("run", help="run any job or report by name")
    jobs = run.add_subparsers(required=True, metavar="JOB")
    for name, job in available_jobs().items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0]
        job_parser = jobs.add_parser(
            name, parents=[table_args], help=summary, description=doc
        )
        job_parser.add_argument(
            "--save", help="store the result here instead of showing it"
        )
        job_parser.set_defaults(command=_run_job, job=job)
        for parameter in _extra_parameters(job):
            if parameter.annotation is FeedConfig:
                _add_dataclass_options(job_parser, FeedConfig)
            else:
                _add_option(
                    job_parser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _validate_source(options: argparse.Namespace) -> str | None:
    if options.stock_dir and not options.exports_dir:
        return "--stock-dir needs --exports-dir"
    if options.stock_dir and getattr(options, "dbase_dir", None):
        return "--dbase-dir goes with --data-dir"
    if (
        options.data_dir
        and options.exports_dir
        and options.command is _publish_continuously
    ):
        return "refresh takes --exports-dir only with --stock-dir"
    return None


def _publish_once(spark: SparkSession, options: argparse.Namespace) -> int:
    outcome = _run_feed(spark, options).outcome
    print(outcome)
    return int(outcome == Outcome.FAILED)


def _run_feed(spark: SparkSession, options: argparse.Namespace) -> FeedRun:
    config = _build_config(options, FeedConfig)
    if options.stock_dir:
        dirs = options.stock_dir, options.exports_dir, options.output_dir
        dbase_options = _build_config(options, DbaseOptions)
        return directory.run_directory_feed(
            spark, *dirs, config, options.run_date, dbase_options
        )
    tables = Tables(spark, options.data_dir)
    if options.exports_dir:
        tables = tables.replace(
            shop_exports=read_export_files(spark, options.exports_dir)
        )
    if options.dbase_dir and config.runs_on(options.run_date):
        tables = dbase.with_dbase_tables(tables, options.dbase_dir, options.output_dir)
    return run_feed_job(tables, options.output_dir, config, options.run_date)


def _publish_continuously(spark: SparkSession, options: argparse.Namespace) -> int:
    output_args = options.output_dir, _build_config(options, FeedConfig)
    if options.stock_dir:
        dirs = options.stock_dir, options.exports_dir
        dbase_options = _build_config(options, DbaseOptions)
        job = streaming.DirectoryRefresh(
            spark, *dirs, *output_args, options=dbase_options
        )
    else:
        job = streaming.FeedRefresh(spark, options.data_dir, *output_args)
    job.run(options.pause)
    return 0


def _migrate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Convert the dBASE directory to input tables."""
    dirs = (options.stock_dir, options.output_dir)
    dbase_options = _build_config(options, DbaseOptions)
    totals = directory.migrate_directory(spark, *dirs, dbase_options, options.by_branch)
    totals.orderBy("table_name", "column_name").show(totals.count())
    return 0


def _preview_code_pages(spark: SparkSession, options: argparse.Namespace) -> int:
    """Preview the most frequent non-ASCII dBASE values decoded with each candidate code page."""
    dbase_options = _build_config(options, DbaseOptions)
    preview = directory.preview_code_pages(
        spark, options.stock_dir, options.candidates, dbase_options
    )
    grouped = preview.groupBy("table_name", "column_name", "raw_hex", "cells")
    pivoted = grouped.pivot("code_page", list(options.candidates)).agg(
        {"decoded": "max"}
    )
    pivoted.orderBy("cells", ascending=False).drop("raw_hex").show(truncate=40)
    return 0


def _import_table(spark: SparkSession, options: argparse.Namespace) -> int:
    """Import a dBASE table, including the text from its memo file."""
    dbase_options = _build_config(options, DbaseOptions)
    directory.import_memo_table(
        spark, options.file, options.output_dir, dbase_options
    ).show()
    return 0


def _ingest_exports(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest export files in any Unicode encoding and register their styles."""
    listed_styles = read_table(spark, options.data_dir, "listed_styles")
    listing.ingest_exports(
        listed_styles, options.exports_dir, options.output_dir
    ).show()
    return 0


def _check_cutover(spark: SparkSession, options: argparse.Namespace) -> int:
    """Reconcile the feed against the legacy job's output files."""
    tables = Tables(spark, options.data_dir)
    config = _build_config(options, FeedConfig)
    cutover = check_cutover(tables, options.old_dir, options.output_dir, config)
    counts = f"{cutover.differing_skus} SKUs differ, {cutover.quarantined_lines} lines quarantined"
    print("passed" if cutover.passed else f"failed: {counts}")
    return int(not cutover.passed)


def _capture_changes(spark: SparkSession, options: argparse.Namespace) -> int:
    """Derive stock changes from two snapshots."""
    old = read_table(spark, options.old_dir, "branch_stock")
    new = read_table(spark, options.new_dir, "branch_stock")
    changes.capture_changes(old, new, options.output_dir).groupBy(
        "change_type"
    ).count().show()
    return 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    job_kwargs = {
        parameter.name: (
            _build_config(options, FeedConfig)
            if parameter.annotation is FeedConfig
            else getattr(options, parameter.name)
        )
        for parameter in _extra_parameters(options.job)
    }
    result = options.job(spark, options.data_dir, **job_kwargs)
    if options.save:
        publish_table(result, options.save)
    else:
        result.show()
    return 0


def _extra_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_dataclass_options(parser: argparse.ArgumentParser, config_cls: type) -> None:
    """Add an option for each field of a dataclass."""
    for field in fields(config_cls):
        _add_option(parser, field.name, field.type, field.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: object, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, default=default, help="default: %(default)s", **_OPTION_STYLES[arg_type]
    )


def _build_config(
    options: argparse.Namespace, config_cls: type
) -> FeedConfig | DbaseOptions:
    values = {field.name: getattr(options, field.name) for field in fields(config_cls)}
    tuple_values = {
        name: tuple(value) for name, value in values.items() if isinstance(value, list)
    }
    return config_cls(**values | tuple_values)
