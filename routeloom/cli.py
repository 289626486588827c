"""Run the route service or one of the built-in jobs.

Connector settings, including credentials, are read from the Spark configuration rather than from
arguments: ``spark.routeloom.kafka.*`` configures the Kafka client and ``spark.routeloom.jdbc.*``
the database connection.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import SparkSession

from routeloom.plans import Job, get_jobs
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import session_builder, get_settings_group
from routeloom.schemas import EVENTS, TEXT_FIELDS
from routeloom.sources import broker
from routeloom.sources.database import (
    StoreMirror,
    configured_database,
    read_audited_tables,
)
from routeloom.sources.endpoint import Endpoint, event_file_source
from routeloom.sources.store import RouteStore, adopt_tables
from routeloom.sources.tables import write_table, write_tables
from routeloom.streaming.ingest import FLUSH_INTERVAL, RouteIngest
from routeloom.streaming.relay import land_events

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, on the given session or a new one."""
    args = _build_parser().parse_args(argv)
    args.action(spark or session_builder().getOrCreate(), args)


def duration(text: str) -> timedelta:
    """Parse a duration with the unit ``s``, ``m``, ``h`` or ``d``, such as ``15m``."""
    if text[-1:] not in _DURATION_UNITS:
        raise ValueError(f"{text!r} lacks a unit")
    return timedelta(**{_DURATION_UNITS[text[-1]]: float(text[:-1])})


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    service = RouteIngest(
        _open_store(spark, args), _build_rules(args), mirror=_build_mirror(spark, args)
    )
    events = _build_source(args).stream(spark, EVENTS)
    service.start(events, _get_checkpoint_path(args), args.every).awaitTermination()


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    kafka_options = {
        f"kafka.{name}": value
        for name, value in get_settings_group(spark, "kafka").items()
    }
    rate_limit = (
        {"maxOffsetsPerTrigger": str(args.max_batch_records)}
        if args.max_batch_records
        else {}
    )
    source = broker.topic_source(
        args.servers, args.topic, **kafka_options | rate_limit | dict(args.option)
    )
    feed = broker.TopicFeedSink(
        broker.topic_sink(args.servers, args.feed_topic, **kafka_options)
    )
    store = _open_store(spark, args)
    mirror = _build_mirror(spark, args)
    service = RouteIngest(
        store, _build_rules(args), feed=feed, mirror=mirror, coalesce=args.coalesce
    )
    records = source.stream(spark, broker.TOPIC_RECORD_SCHEMA)
    service.start_live(
        records, _get_checkpoint_path(args), args.every
    ).awaitTermination()


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    store = RouteStore(spark, args.store)
    service = RouteIngest(store, _build_rules(args), mirror=_build_mirror(spark, args))
    service.backfill(_build_source(args).read(spark, EVENTS))


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    land_events(spark, _build_source(args), args.table, args.checkpoint)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = RouteStore(spark, args.store).tables()
    write_tables(args.data, **{f"{name}.parquet": df for name, df in tables.items()})


def _list_superseded_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in RouteStore(spark, args.store).superseded_folders():
        print(folder)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    arg_values = vars(args) | (
        {"rules": _build_rules(args)} if "audit_user" in args else {}
    )
    settings = {
        name: arg_values[name]
        for name in _get_job_settings(args.job)
        if name in arg_values
    }
    result = args.job(spark, args.data, **settings)
    if args.save:
        write_table(result, args.save)
    else:
        result.show(truncate=False)


def _build_rules(args: argparse.Namespace) -> RouteRules:
    return RouteRules(
        slot=args.departure_slot,
        default_departure=args.default_departure,
        required_fields=tuple(args.require),
        audit_user=args.audit_user,
    )


def _build_source(args: argparse.Namespace) -> Endpoint:
    return event_file_source(args.source, args.format, **dict(args.option))


def _get_checkpoint_path(args: argparse.Namespace) -> str:
    return args.checkpoint or f"{args.store}/checkpoint"


def _build_mirror(spark: SparkSession, args: argparse.Namespace) -> StoreMirror | None:
    database = configured_database(spark)
    return StoreMirror(database) if database and not args.no_mirror else None


def _open_store(spark: SparkSession, args: argparse.Namespace) -> RouteStore:
    if args.adopt:
        return adopt_tables(spark, args.adopt, args.store)
    store = RouteStore(spark, args.store)
    if args.adopt_database:
        database = configured_database(spark)
        if database is None:
            raise SystemExit(
                "--adopt-database needs the setting spark.routeloom.jdbc.url"
            )
        store.adopt(**read_audited_tables(database))
    return store


def _get_job_settings(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param for param in parameters if param.kind is param.KEYWORD_ONLY
    }


def _build_parser() -> argparse.ArgumentParser:
    rules, reader, store, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    rules.add_argument("--departure-slot", type=duration, default=DEFAULT_RULES.slot)
    rules.add_argument(
        "--default-departure",
        type=time.fromisoformat,
        default=DEFAULT_RULES.default_departure,
    )
    rules.add_argument("--require", nargs="+", choices=TEXT_FIELDS, default=())
    rules.add_argument("--audit-user", default=DEFAULT_RULES.audit_user)
    reader.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's reader, such as pathGlobFilter or startingOffsets",
    )
    files = argparse.ArgumentParser(add_help=False, parents=[reader])
    files.add_argument("--source", required=True, help="folder of event files")
    files.add_argument("--format", default="parquet", help="their format")
    store.add_argument(
        "--store", required=True, help="folder of the routes and their audit trail"
    )
    sinks = argparse.ArgumentParser(add_help=False, parents=[store])
    sinks.add_argument(
        "--no-mirror", action="store_true", help="write nothing to the database"
    )
    stream.add_argument(
        "--checkpoint", help="folder of the progress; by default inside the store"
    )
    adopt_group = stream.add_mutually_exclusive_group()
    adopt_group.add_argument(
        "--adopt", help="start a new store from the tables in this data folder"
    )
    adopt_group.add_argument(
        "--adopt-database", action="store_true", help="or from the database"
    )

    parser = argparse.ArgumentParser(prog="routeloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    help_text = "apply new event files to a store"
    ingest = commands.add_parser(
        "ingest", help=help_text, parents=[files, sinks, stream, rules]
    )
    ingest.add_argument(
        "--every", type=duration, help="keep running, with a batch this often"
    )
    ingest.set_defaults(action=_run_ingest)

    help_text = "run between two Kafka topics"
    live = commands.add_parser(
        "live", help=help_text, parents=[reader, sinks, stream, rules]
    )
    live.add_argument("--servers", required=True, help="bootstrap servers")
    live.add_argument("--topic", default=broker.EVENT_TOPIC)
    live.add_argument("--feed-topic", default=broker.FEED_TOPIC)
    live.add_argument(
        "--every", type=duration, default=FLUSH_INTERVAL, help="flush interval"
    )
    live.add_argument(
        "--max-batch-records", type=int, help=f"default: {broker.MAX_BATCH_RECORDS}"
    )
    live.add_argument(
        "--coalesce", action="store_true", help="send one record per route and flush"
    )
    live.set_defaults(action=_run_live)

    help_text = "fill an empty store from a whole log"
    backfill = commands.add_parser(
        "backfill", help=help_text, parents=[files, sinks, rules]
    )
    backfill.set_defaults(action=_run_backfill)

    help_text = "copy new event files into a table partitioned by date"
    land = commands.add_parser("land", help=help_text, parents=[files])
    land.add_argument("--table", required=True)
    land.add_argument("--checkpoint", required=True)
    land.set_defaults(action=_run_land)

    help_text = "write the tables of a store to a data folder that jobs can read"
    export = commands.add_parser("export", help=help_text, parents=[store])
    export.add_argument("--data", required=True)
    export.set_defaults(action=_run_export)

    help_text = (
        "list the old copies of a store's routes that a retention job may delete"
    )
    commands.add_parser("superseded", help=help_text, parents=[store]).set_defaults(
        action=_list_superseded_folders
    )

    _add_job_subcommands(
        commands.add_parser("run", help="run a job over a data folder"), rules
    )
    return parser


def _add_job_subcommands(
    run_parser: argparse.ArgumentParser, rules_parser: argparse.ArgumentParser
) -> None:
    """Add one subcommand per job, with an option for each setting of a supported type."""
    subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(get_jobs().items()):
        settings = _get_job_settings(job)
        description = inspect.getdoc(job)
        parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            parents=[rules_parser] if "rules" in settings else [],
        )
        parser.add_argument("--data", required=True, help="folder of the input tables")
        parser.add_argument(
            "--save", help="write the result here instead of showing its start"
        )
        parser.set_defaults(action=_run_job, job=job)
        for setting in settings.values():
            _add_option(parser, setting)


def _add_option(parser: argparse.ArgumentParser, setting: inspect.Parameter) -> None:
    option = f"--{setting.name.replace('_', '-')}"
    default = setting.default
    converters = {
        int: int,
        float: float,
        str: str,
        str | None: str,
        datetime: datetime.fromisoformat,
        timedelta: duration,
    }
    if setting.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif setting.annotation in converters:
        converter = converters[setting.annotation]
        parser.add_argument(
            option, type=converter, default=default, help=f"default: {default}"
        )
