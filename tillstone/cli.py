"""Command-line interface for pipeline stages, end-to-end runs and table jobs.

The exit status is 0 on success, 1 on error, and 3 if the run completed but quality checks failed.
"""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillstone.catalog import JOBS
from tillstone.errors import IncompleteBatchError, TillstoneError
from tillstone.functions.clock import format_batch_id, require_batch_id, utc_now
from tillstone.maintenance.erasure import erase_customers
from tillstone.maintenance.housekeeping import (
    TARGET_FILE_BYTES,
    compact_and_describe,
    expire_history,
)
from tillstone.operators.batches import summarise_completeness
from tillstone.operators.checks import failed_checks
from tillstone.plans.file_loads import load_stage
from tillstone.plans.lakehouse import Lakehouse
from tillstone.plans.landing import land
from tillstone.plans.loading import count_raw_tables, load_missing_batches
from tillstone.plans.modelling import build_star, check_marts
from tillstone.plans.refining import describe_refined, refine_batch
from tillstone.quality.files import validate_files
from tillstone.runtime import build_session
from tillstone.sources.bronze import CsvBronzeSource
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.watched import WatchedDirectory
from tillstone.streaming.files import ingest_to_silver, run_on_arrival
from tillstone.streaming.running import POLL_SECONDS, await_all_queries
from tillstone.synthetic.shop import ShopDataGenerator

EXIT_FAILURE = 1
EXIT_CHECKS_FAILED = 3

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstone").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except TillstoneError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_FAILURE


def _generate(options: Namespace) -> None:
    """Write a synthetic batch of all three feeds to a watched directory."""
    watched = _open_watched_folder(options)
    batch_id = options.batch or format_batch_id(utc_now())
    row_counts = options.customers, options.products, options.orders
    generator = ShopDataGenerator(options.seed, options.first_day, options.last_day)
    watched.drop(batch_id, generator.feeds(watched.spark, *row_counts))
    print(f"Dropped batch {batch_id}")


def _inspect(options: Namespace) -> int:
    """List files in a watched directory that have an invalid header or corrupt records."""
    rejected_df = (
        validate_files(_open_watched_folder(options).read_lines())
        .filter("NOT accepted")
        .drop("accepted")
    )
    if rejected_df.isEmpty():
        print("All files are sound")
        return 0
    _show(rejected_df)
    return EXIT_CHECKS_FAILED


def _land(options: Namespace) -> None:
    """Copy files unchanged from a watched directory to bronze, as one batch if --batch is set."""
    batch_id = _parse_batch_id(options)
    result = land(
        _open_watched_folder(options),
        _open_lakehouse(options).bronze,
        batch_id=batch_id,
    )
    print(
        f"{result.copied} landed, {result.unchanged} skipped, {result.refused} refused"
    )
    result.raise_if_refused()
    if result.incomplete:
        raise IncompleteBatchError(
            f"Feeds are still missing from {', '.join(result.incomplete)}"
        )


def _refine(options: Namespace) -> None:
    """Clean a bronze batch (the latest by default) and write it to silver."""
    lakehouse = _open_lakehouse(options)
    refined = refine_batch(
        lakehouse.bronze, lakehouse.silver, _resolve_run_time(options), options.batch
    )
    _show(describe_refined(lakehouse.silver, refined))


def _stage(options: Namespace) -> None:
    """List the files in a stage. With --location, first register the stage at that path."""
    stages = _open_lakehouse(options).warehouse.stages
    if options.location:
        stages.create(options.stage, options.location)
    _show(stages.open(options.stage).list_files())


def _load(options: Namespace) -> None:
    """Incrementally load silver batches into the raw tables, or individual files with --stage."""
    lakehouse = _open_lakehouse(options)
    if options.reset:
        lakehouse.warehouse.reset_raw()
    if options.stage:
        for result in load_stage(lakehouse.warehouse, options.stage).values():
            result.raise_if_refused()
    else:
        load_missing_batches(lakehouse.silver, lakehouse.warehouse)
    _show(count_raw_tables(lakehouse.warehouse))


def _build(options: Namespace) -> int:
    """Rebuild the staging views and marts from one or all raw batches, then validate the marts."""
    warehouse = _open_lakehouse(options).warehouse
    build_star(warehouse, _resolve_run_time(options), options.batch)
    return _report_check_results(failed_checks(check_marts(warehouse)))


def _check(options: Namespace) -> int:
    """Run the 16 data quality checks on the stored marts."""
    return _report_check_results(
        failed_checks(check_marts(_open_lakehouse(options).warehouse))
    )


def _run(options: Namespace) -> int:
    """Land watched files (as one batch with --batch) and build the marts from the latest batch."""
    batch_id = _parse_batch_id(options)
    report = _open_lakehouse(options).run_drop(
        _open_watched_folder(options), _resolve_run_time(options), batch_id
    )
    if report.failure:
        raise report.failure
    print(f"Published batch {report.batch_id}")
    return _report_check_results(report.failed_checks)


def _process_backlog(options: Namespace) -> None:
    """Process all complete batches through silver into raw, resuming from the previous run."""
    lakehouse = _open_lakehouse(options)
    for report in lakehouse.run_backlog(_resolve_run_time(options)):
        report.raise_if_broken()
    _show(lakehouse.load_status())


def _replay(options: Namespace) -> None:
    """Reprocess and reload one batch without affecting other batches."""
    lakehouse = _open_lakehouse(options)
    _show(
        describe_refined(
            lakehouse.silver,
            lakehouse.replay(options.batch, _resolve_run_time(options)),
        )
    )


def _show_status(options: Namespace) -> None:
    """Show the missing feeds and the build and publish status of each landed batch."""
    lakehouse = _open_lakehouse(options)
    missing_feeds_df = summarise_completeness(lakehouse.bronze.list_files()).select(
        "batch_id", "missing_feeds"
    )
    _show(
        missing_feeds_df.join(lakehouse.build_status(), "batch_id").orderBy(
            "batch_id", ascending=False
        )
    )


def _watch(options: Namespace) -> None:
    """Continuously process batches through to the marts as their files arrive."""
    lakehouse = _open_lakehouse(options)
    await_all_queries(
        run_on_arrival(
            _open_watched_folder(options),
            lakehouse,
            options.run_time,
            options.poll_seconds,
        )
    )


def _ingest(options: Namespace) -> None:
    """Continuously clean incoming files and write them to ROOT/streamed_silver."""
    watched = _open_watched_folder(options)
    silver = ParquetLayer(watched.spark, f"{options.root}/streamed_silver")
    checkpoint_dir = f"{options.root}/checkpoints/streamed_silver"
    queries = ingest_to_silver(
        watched, silver, checkpoint_dir, options.run_time, options.poll_seconds
    )
    await_all_queries(*queries)


def _compact(options: Namespace) -> None:
    """Compact the small files in each batch partition of a silver directory."""
    _show(
        compact_and_describe(
            ParquetLayer(build_session(), options.silver), options.target_bytes
        )
    )


def _expire(options: Namespace) -> None:
    """Archive raw rows that were superseded before the given batch."""
    archived_counts = expire_history(
        _open_lakehouse(options).warehouse, require_batch_id(options.batch)
    )
    print(
        "\n".join(
            f"Archived {count} row(s) of {feed.name}"
            for feed, count in archived_counts.items()
        )
    )


def _erase(options: Namespace) -> None:
    """Permanently erase customers' names and contact details from silver, raw and the dimension."""
    lakehouse = _open_lakehouse(options)
    erased_counts = erase_customers(
        lakehouse.spark.read.parquet(options.ids), lakehouse.silver, lakehouse.warehouse
    )
    print(
        "\n".join(
            f"Erased {count} row(s) in {layer}"
            for layer, count in erased_counts.items()
        )
    )


def _list_jobs(_options: Namespace) -> None:
    """List the table jobs and their settings."""
    for name, job in JOBS.items():
        print(
            f"{name}({', '.join(_get_setting_parsers(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _run_job(options: Namespace) -> None:
    """Run a table job on a data directory."""
    job = JOBS[options.job]
    parsers = _get_setting_parsers(job)
    settings = {}
    for name, _, raw_value in (setting.partition("=") for setting in options.settings):
        try:
            settings[name] = parsers[name](raw_value)
        except (KeyError, ValueError) as error:
            raise TillstoneError(
                f"{options.job} cannot take {name}={raw_value}"
            ) from error
    result_df = job(build_session(), options.data_dir, **settings)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        _show(result_df)


_ARGUMENTS: dict[str, dict] = {
    "watched": {"help": "the folder where the shop drops its files"},
    "root": {"help": "the folder that holds the lakehouse"},
    "batch": {"help": "the batch id"},
    "silver": {"help": "the silver root"},
    "stage": {"help": "the name of the stage"},
    "ids": {"help": "a Parquet table with the column customer_id"},
    "job": {"choices": list(JOBS), "metavar": "job", "help": "see the jobs command"},
    "data_dir": {"help": "the folder of Parquet tables"},
    "settings": {"nargs": "*", "metavar": "NAME=VALUE", "help": "settings of the job"},
    "--save": {
        "help": "write the result as Parquet to this new folder, instead of showing it"
    },
    "--batch": {"help": "the batch id"},
    "--name": {"default": "shop", "help": "the prefix of the warehouse's namespaces"},
    "--bronze": {"help": "the bronze root, instead of ROOT/bronze"},
    "--silver": {"help": "the silver root, instead of ROOT/silver"},
    "--stage": {"help": "the name of the stage to load from"},
    "--location": {"help": "the silver root that the name stands for"},
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size of a file",
    },
    "--reset": {"action": "store_true", "help": "start the raw tables afresh first"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp, instead of now",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a wrong header or a corrupt record",
    },
    "--once": {
        "action": "store_const",
        "dest": "poll_seconds",
        "const": None,
        "default": POLL_SECONDS,
        "help": f"stop when nothing is left, instead of looking every {POLL_SECONDS} seconds",
    },
    "--customers": {"type": int, "default": 500},
    "--products": {"type": int, "default": 100},
    "--orders": {"type": int, "default": 5000},
    "--seed": {"type": int, "default": 42},
    "--first-day": {"type": date.fromisoformat, "default": ShopDataGenerator.first_day},
    "--last-day": {"type": date.fromisoformat, "default": ShopDataGenerator.last_day},
}

_LAKEHOUSE = "root --name --bronze --silver"

_COMMANDS: dict[str, tuple[Callable[[Namespace], int | None], str]] = {
    "generate": (
        _generate,
        "watched --batch --customers --products --orders --seed --first-day --last-day",
    ),
    "inspect": (_inspect, "watched"),
    "land": (_land, f"watched {_LAKEHOUSE} --batch"),
    "refine": (_refine, f"{_LAKEHOUSE} --batch --strict --run-time"),
    "stage": (_stage, f"{_LAKEHOUSE} stage --location"),
    "load": (_load, f"{_LAKEHOUSE} --reset --stage"),
    "build": (_build, f"{_LAKEHOUSE} --batch --run-time"),
    "check": (_check, _LAKEHOUSE),
    "run": (_run, f"watched {_LAKEHOUSE} --batch --strict --run-time"),
    "backlog": (_process_backlog, f"{_LAKEHOUSE} --strict --run-time"),
    "replay": (_replay, f"{_LAKEHOUSE} batch --strict --run-time"),
    "status": (_show_status, _LAKEHOUSE),
    "watch": (_watch, f"watched {_LAKEHOUSE} --once --strict --run-time"),
    "ingest": (_ingest, "watched root --once --run-time"),
    "compact": (_compact, "silver --target-bytes"),
    "expire": (_expire, f"{_LAKEHOUSE} batch"),
    "erase": (_erase, f"{_LAKEHOUSE} ids"),
    "jobs": (_list_jobs, ""),
    "job": (_run_job, "job data_dir settings --save"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, strict=False)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _get_setting_parsers(job: Callable) -> dict[str, Callable[[str], object]]:
    """Return a string parser for each job parameter after the session and data directory."""
    parsers = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        parameter.name: parsers.get(parameter.annotation, str)
        for parameter in parameters
    }


def _open_watched_folder(options: Namespace) -> WatchedDirectory:
    return WatchedDirectory(build_session(), options.watched)


def _open_lakehouse(options: Namespace) -> Lakehouse:
    spark = build_session()
    bronze = CsvBronzeSource(
        spark, options.bronze or f"{options.root}/bronze", options.strict
    )
    silver = ParquetLayer(spark, options.silver or f"{options.root}/silver")
    return Lakehouse(spark, options.root, options.name, bronze, silver)


def _parse_batch_id(options: Namespace) -> str | None:
    return None if options.batch is None else require_batch_id(options.batch)


def _resolve_run_time(options: Namespace) -> datetime:
    return options.run_time or utc_now()


def _report_check_results(failures: list[str]) -> int:
    print("\n".join(f"Failed: {check}" for check in failures) or "All checks passed")
    return EXIT_CHECKS_FAILED if failures else 0


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
