"""The command line: run and look after the flow, or run a ready-made job on a data folder."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide import plans
from rowtide.functions.clock import DAY_MS
from rowtide.layers import bronze
from rowtide.layers.warehouse import LAYERS, TableNames, Warehouse
from rowtide.plans.results import get_commit_metrics
from rowtide.session import build_session
from rowtide.sources import topic
from rowtide.sources.file_stream import UNLIMITED_FILE_AGE
from rowtide.sources.landing import FILES_PER_BATCH, FORMATS, LandingZone
from rowtide.storage.buckets import KEYS_PER_BUCKET
from rowtide.streaming.evolution import get_schema_changes
from rowtide.streaming.medallion import Medallion, topic_log

# The session setting that names the landing folder if the command line does not.
SOURCE_CONF_KEY = "spark.source"


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``rowtide.plans`` that take a data folder, by name."""
    jobs = {}
    for entry in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(entry.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                not name.startswith("_")
                and "data_dir" in inspect.signature(function).parameters
            ):
                jobs[name] = function
    return jobs


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    names = TableNames(args.bronze, args.silver, args.gold)
    return Warehouse(spark, args.warehouse, names, args.bucket_width)


def _build_landing_zone(spark: SparkSession, args: argparse.Namespace) -> LandingZone:
    folder = args.landing or spark.conf.get(SOURCE_CONF_KEY, None)
    if not folder:
        raise SystemExit(
            f"Name the landing folder with --landing or in {SOURCE_CONF_KEY}."
        )
    return LandingZone(folder, args.format, args.files_per_batch, args.max_file_age)


def _get_flatten_options(args: argparse.Namespace) -> dict:
    return {"after_only": args.after_only, "clock_zone": args.clock_zone}


def _build_pipeline(
    spark: SparkSession, args: argparse.Namespace, **options
) -> Medallion:
    chosen = (
        "source_table",
        "database",
        "learn_schema",
        "apply_truncates",
        "keep_cleaned",
    )
    options |= _get_flatten_options(args) | {
        name: getattr(args, name) for name in chosen
    }
    return Medallion(
        _build_landing_zone(spark, args), _build_warehouse(spark, args), **options
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take what has landed through bronze and silver to gold, once or continuously."""
    broker = dict(option.split("=", 1) for option in args.kafka)
    flow = _build_pipeline(
        spark, args, topic=topic.read_kafka_stream(spark, broker) if broker else None
    )
    if args.interval:
        flow.run_continuously(args.interval)
    else:
        flow.run()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild layers from the landing folder. Gold is protected and refuses."""
    _build_pipeline(spark, args).full_refresh(*args.layers)


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Undo the records whose enqueue time starts with a prefix. Stop the flow first."""
    _build_pipeline(spark, args).withdraw_load(args.prefix)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase customers, and list the older folders that are left to delete. Stop the flow first."""
    for folder in _build_pipeline(spark, args).erase_customers(args.customers):
        print(folder)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder that the flow does not watch into bronze; safe to repeat."""
    table = _build_warehouse(spark, args).bronze
    print(
        bronze.backfill(
            table, _build_landing_zone(spark, args), **_get_flatten_options(args)
        ).counts
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge bronze's small files; safe while the flow runs."""
    _build_warehouse(spark, args).bronze.compact()


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make silver forget the deletes that are older than some days. Stop the flow first."""
    _build_warehouse(spark, args).silver.purge_tombstones(args.days * DAY_MS)


def _hidden(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the landing files that are not loaded because of their names."""
    _build_landing_zone(spark, args).listing(spark, only_hidden=True).show(
        args.rows, truncate=False
    )


def _schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the columns that bronze has learned or widened."""
    get_schema_changes(_build_warehouse(spark, args).bronze).show(
        args.rows, truncate=False
    )


def _counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what all commits of any table have counted, such as the rows dropped per rule."""
    for name, count in get_commit_metrics(spark, args.table).items():
        print(f"{name:30} {count}")


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data folders that neither the current version nor any reader needs."""
    for table in _build_warehouse(spark, args).tables.values():
        for folder in table.superseded_folders():
            print(folder)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the layers as partitioned tables of a catalog database."""
    print(*_build_warehouse(spark, args).publish(args.database).values(), sep="\n")


def _log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what the latest batches of every stage read, dropped and changed."""
    warehouse = _build_warehouse(spark, args)
    log = warehouse.run_log(topic=topic_log(warehouse))
    log.orderBy("started_at", ascending=False).show(args.rows, truncate=False)


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder, and show or store its result."""
    result = get_builtin_jobs()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _build_parser() -> argparse.ArgumentParser:
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument(
        "--warehouse", required=True, help="folder that holds the three layers"
    )
    for layer in LAYERS:
        tables.add_argument(
            f"--{layer}", default=getattr(TableNames, layer), help="table name"
        )
    tables.add_argument(
        "--bucket-width",
        type=int,
        default=KEYS_PER_BUCKET,
        help="ids per bucket of a new silver",
    )

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument(
        "--landing", help=f"landing folder; default: the setting {SOURCE_CONF_KEY}"
    )
    files.add_argument(
        "--format", choices=FORMATS, default="json", help="of the landing files"
    )
    files.add_argument(
        "--files-per-batch", type=int, help=f"default: {FILES_PER_BATCH}"
    )
    files.add_argument(
        "--after-only", action="store_true", help="ignore old rows; loses deletes"
    )
    files.add_argument(
        "--clock-zone", default="UTC", help="of the source's commit times"
    )
    files.add_argument(
        "--max-file-age",
        default=UNLIMITED_FILE_AGE,
        help="of the files to watch, such as 30d",
    )

    flow = argparse.ArgumentParser(add_help=False, parents=[tables, files])
    flow.add_argument(
        "--database", help="catalog database in which to keep the layers current"
    )
    flow.add_argument(
        "--source-table", default=topic.ORDER_LINES_TABLE, help="to replicate"
    )
    flow.add_argument(
        "--learn-schema", action="store_true", help="add columns for new fields"
    )
    flow.add_argument(
        "--apply-truncates", action="store_true", help="default: drop and count them"
    )
    flow.add_argument(
        "--keep-cleaned", action="store_true", help="store the valid changes too"
    )

    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument("--rows", type=int, default=20, help="number of rows to show")

    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__[1:], parents=parents, help=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    run = command(_run, flow)
    run.add_argument(
        "--interval", help='keep running, with a batch every, say, "30 seconds"'
    )
    run.add_argument("--kafka", action="append", default=[], metavar="OPTION=VALUE")
    command(_refresh, flow).add_argument("layers", nargs="+", choices=LAYERS)
    command(_withdraw, flow).add_argument("prefix", help="such as 2024-04-04")
    command(_erase, flow).add_argument("customers", type=int, nargs="+")
    command(_backfill, tables, files)
    command(_compact, tables)
    command(_purge, tables).add_argument(
        "days", type=int, help="how long to keep deletes"
    )
    command(_hidden, files, shown)
    command(_schema, tables, shown)
    command(_counts).add_argument("table", help="folder of the table")
    command(_superseded, tables)
    command(_publish, tables).add_argument("database")
    command(_log, tables, shown)
    job = command(_job, shown)
    job.add_argument("name", choices=sorted(get_builtin_jobs()), metavar="name")
    job.add_argument("data_dir")
    job.add_argument(
        "--output", help="new folder in which to store the result as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or in a new one."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(get_builtin_jobs().items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("rowtide").setLevel(logging.INFO)
        args.action(spark or build_session(), args)
