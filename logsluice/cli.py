"""Turn text logs into tables of messages."""

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from logsluice import queries
from logsluice.config.aliases import ConfigError
from logsluice.config.reader import UNLIMITED, ReaderConfig
from logsluice.plans.ingest import ingest_folder
from logsluice.session import build_session
from logsluice.sinks.tables import write_table
from logsluice.sources.changes import ChangeSource
from logsluice.sources.tables import SCHEMAS
from logsluice.streaming.control import stop_gracefully
from logsluice.streaming.feeds import read_feed
from logsluice.streaming.reader import LogReader, error_table, message_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except ConfigError as exc:
        parser.exit(2, f"Invalid configuration: {exc}\n")


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` package, keyed by name."""
    names = [module.name for module in iter_modules(queries.__path__)]
    modules = [
        import_module(f"{queries.__name__}.{name}") for name in names if name[0] != "_"
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logsluice", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest = add_command("ingest", _ingest)
    tail = add_command("tail", _tail)
    compact = add_command("compact", _compact)
    query = add_command("query", _query)
    add_command("queries", _list_queries)
    for command in (ingest, tail):
        command.add_argument(
            "config", type=Path, help="the reader's JSON configuration"
        )
        command.add_argument("output", help="the folder for the tables")
        command.add_argument(
            "--parent-event", help="the id of the event to report the run under"
        )
    tail.add_argument(
        "--journal", help="follow this feed of file changes instead of the folder"
    )
    tail.add_argument(
        "--store", help="a table of stored messages from which to continue"
    )
    tail.add_argument("--catch-up", action="store_true", help="stop when up to date")
    compact.add_argument("output", help="the folder to which a tailing reader writes")
    query.add_argument("name", choices=available_queries(), metavar="name")
    query.add_argument("data_dir", help="the folder of input tables")
    query.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser


def _read_config(path: Path) -> ReaderConfig:
    try:
        return ReaderConfig.from_json(path.read_text(encoding="utf-8"))
    except OSError as exc:
        raise ConfigError(f"{path}: {exc.strerror}") from None


def _ingest(options: argparse.Namespace) -> None:
    """Read a folder of finished logs once."""
    config = _read_config(options.config)
    spark = build_session("logsluice ingest")
    result = ingest_folder(
        spark, config, config.log_directory, options.output, options.parent_event
    )
    print(f"{result.messages.count()} messages, {result.errors.count()} rejected lines")


def _tail(options: argparse.Namespace) -> None:
    """Follow growing logs until stopped by SIGTERM or SIGINT."""
    config = _read_config(options.config)
    spark = build_session("logsluice tail")
    reader = LogReader(spark, config, options.output, parent_event=options.parent_event)
    if options.store:
        reader.continue_from(
            spark.read.schema(SCHEMAS["stored_messages"]).parquet(options.store)
        )
    stop_requested = threading.Event()
    for signum in (signal.SIGTERM, signal.SIGINT):
        signal.signal(signum, lambda *_: stop_requested.set())
    with reader.events.reporting_failure():
        if options.journal:
            changes = read_feed(spark, options.journal, "file_changes")
            if config.max_bytes_per_poll != UNLIMITED:
                changes = ChangeSource.on_demand(changes)
            query = reader.follow(changes, catch_up=options.catch_up)
        else:
            query = reader.watch(catch_up=options.catch_up)
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                stop_gracefully(query)
        reader.outbox.drain()


def _compact(options: argparse.Namespace) -> None:
    """Compact small files in the message and error tables; the reader may keep running."""
    spark = build_session("logsluice compact")
    for table in (
        message_table(spark, options.output),
        error_table(spark, options.output),
    ):
        print(f"{table.path}: compacted through poll {table.compact()}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query over a folder of input tables."""
    spark = build_session(f"logsluice {options.name}")
    result_df = available_queries()[options.name](spark, options.data_dir)
    if options.output:
        write_table(result_df, options.output)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, function in available_queries().items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")
