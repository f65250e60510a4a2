"""Find and remove automated traffic in clickstream tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

from trafficsift.jobs.csv_intake import (
    classify_agent_files,
    import_pattern_file,
    read_rule_table,
)
from trafficsift.jobs.discovery import PREVIEW_ROWS, load_ensemble, run_discovery
from trafficsift.jobs.exclusion import write_clean_traffic
from trafficsift.jobs.exploration import explore_discovery
from trafficsift.jobs.registry_upkeep import merge_deltas
from trafficsift.jobs.restatement import CleanTrafficTable
from trafficsift.jobs.review import REVIEW_DAYS, run_review
from trafficsift.jobs.schedule import DiscoverySchedule
from trafficsift.operators.agents import DISCOVERY_LOOKBACK_DAYS
from trafficsift.operators.anomaly import CONTAMINATION, PER_FEATURE_SCORE, SCORE
from trafficsift.operators.classify import Ensemble
from trafficsift.operators.learning import CUTOFF, Boosting, BotModel
from trafficsift.operators.plugins import installed_parsers
from trafficsift.operators.sessions import SESSION_GAP_SECONDS
from trafficsift.plans import named_queries
from trafficsift.session import build_session
from trafficsift.sources.csv_files import DELTA_LAYOUT, read_lines
from trafficsift.sources.hits import HIT_COLUMNS, HitFields
from trafficsift.sources.versions import VersionedFolder
from trafficsift.sources.warehouse import (
    DATASETS,
    REGISTRY_TABLE,
    CatalogWarehouse,
    Warehouse,
    normalize_dataset_names,
)
from trafficsift.streaming import agents, bursts, sessions
from trafficsift.streaming.runner import read_hit_stream, send_heartbeat
from trafficsift.streaming.timeliness import log_arrival_report

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

# The streaming jobs, each with the option that only it requires.
_STREAM_JOBS = {
    "tag": None,
    "discover": "store",
    "rates": None,
    "sessions": None,
    "score": "model",
    "bursts": None,
}
_WINDOWED_JOBS = ("sessions", "score", "bursts")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0 on success and 1 on failure; bad arguments exit with 2."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trafficsift").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except Exception:
        log.exception("The run failed")
        return 1
    return 0


def discover(spark: SparkSession, args: Arguments) -> None:
    """Publish the recent bots that are not yet registered as a delta."""
    warehouse = _warehouse(spark, args)
    report = run_discovery(
        warehouse,
        args.output,
        args.run_date,
        days=args.days,
        min_votes=args.min_votes,
        audit_path=args.audit_out,
        dry_run=args.dry_run,
        ensemble=_ensemble(spark, args, warehouse),
        layout=replace(DELTA_LAYOUT, header=args.header),
    )
    report.categories.show(PREVIEW_ROWS, truncate=False)
    if args.dry_run:
        report.delta.show(PREVIEW_ROWS, truncate=False)


def explore(spark: SparkSession, args: Arguments) -> None:
    """Inspect a dry run of discovery: its voters, disputed agents, categories and delta."""
    warehouse = _warehouse(spark, args)
    ensemble = _ensemble(spark, args, warehouse)
    found = explore_discovery(
        warehouse, args.output, args.run_date, args.days, ensemble
    )
    sections = VersionedFolder(spark, f"{args.output}/sections").write(found.sections)
    for name in ("voters", "categories", "disputed"):
        sections.where(sections["section"] == name).orderBy("row_rank").show(
            30, truncate=False
        )


def schedule(spark: SparkSession, args: Arguments) -> None:
    """Do every unfinished daily discovery up to the run date, registering what each finds."""
    warehouse = _warehouse(spark, args).needing("ts", "user_agent", "received_at")
    registry = warehouse.writable_registry(args.store)
    ensemble = _ensemble(spark, args, warehouse)
    runs = DiscoverySchedule(registry, ensemble, args.output, args.days)
    run_dates = runs.runs_until(args.run_date, args.since)
    warehouse.scan().attempt(lambda scan: runs.catch_up(scan.hits, run_dates))


def merge(spark: SparkSession, args: Arguments) -> None:
    """Check uploaded delta files and register their new bots."""
    registry = _warehouse(spark, args).writable_registry(args.store)
    refused = merge_deltas(read_lines(spark, args.input), registry, args.quarantine)
    log.info("Lines refused: %s", dict(refused.groupBy("reason").count().collect()))


def exclude(spark: SparkSession, args: Arguments) -> None:
    """Write the hits that reports should use, without registered bots."""
    warehouse = _warehouse(spark, args)
    write_clean_traffic(warehouse.hits(), warehouse.registered_keys(), args.output)


def restate(spark: SparkSession, args: Arguments) -> None:
    """Add new hits to the reporting table, and bring its past in line with the registry."""
    warehouse = _warehouse(spark, args)
    table = CleanTrafficTable(spark, args.output)
    table.catch_up(warehouse.hits(), warehouse.registered_keys(), args.run_date)


def review(spark: SparkSession, args: Arguments) -> None:
    """Write a review file of sessions that behave like bots although their agent is unknown."""
    run_review(
        _warehouse(spark, args),
        args.output,
        args.run_date,
        dataset=args.dataset,
        days=args.days,
        gap=args.session_gap,
        contamination=args.contamination,
        cutoff=args.cutoff,
        boosting=Boosting(n_trees=args.trees, max_rows=args.max_training_rows),
        model=BotModel.load(args.model) if args.model else None,
        outlier_score=args.outlier_score,
    )


def classify_csv(spark: SparkSession, args: Arguments) -> None:
    """Judge the agents in a column of CSV files."""
    lines = read_lines(spark, args.input)
    report = classify_agent_files(
        lines, _ensemble(spark, args), args.column, args.output
    )
    if not args.output:
        report.verdicts.show(truncate=False)


def import_rules(spark: SparkSession, args: Arguments) -> None:
    """Check a CSV file of patterns and store the usable ones as a rule table."""
    records = import_pattern_file(
        read_lines(spark, args.input), args.detector, args.output
    )
    log.info("Lines by status: %s", dict(records.groupBy("status").count().collect()))


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in the hit tables."""
    warehouse = _warehouse(spark, args)
    hits = read_hit_stream(
        warehouse, heartbeats=args.heartbeats if args.job in _WINDOWED_JOBS else None
    )
    ensemble = partial(_ensemble, spark, args, warehouse)
    known = warehouse.registered_keys
    run = {"output": args.output, "interval": args.interval}
    if (needed := _STREAM_JOBS[args.job]) and not getattr(args, needed):
        raise ValueError(f"The {args.job} stream needs --{needed}")
    match args.job:
        case "tag":
            running = agents.start_tagging(hits, ensemble(), known=known, **run)
        case "discover":
            registry = warehouse.writable_registry(args.store)
            running = agents.start_discovery(hits, ensemble(), registry, **run)
        case "rates":
            running = agents.start_hourly_rates(hits, ensemble(), **run)
        case "sessions":
            running = sessions.start_sessions(hits, **run)
        case "score":
            running = sessions.start_scoring(
                hits, BotModel.load(args.model), known, **run
            )
        case "bursts":
            running = bursts.start_burst_alerts(hits, known, **run)
    running.awaitTermination()
    log_arrival_report(spark, args.output)


def heartbeat(spark: SparkSession, args: Arguments) -> None:
    """Tell windowed streams that an idle site has no more hits up to a time."""
    send_heartbeat(spark, args.heartbeats, args.dataset, args.at)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query, and show its first rows or save it as Parquet."""
    options = {"run_date": args.run_date, "model": args.model, "output": args.keep_in}
    given = {name: value for name, value in options.items() if value}
    function = named_queries()[args.name]
    if "datasets" in inspect.signature(function).parameters:
        given["datasets"] = args.datasets
    result = function(spark, _warehouse(spark, args), **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    kind = CatalogWarehouse if args.database else Warehouse
    fields = HitFields(args.namespace, **dict(args.field))
    datasets = tuple(normalize_dataset_names(getattr(args, "datasets", DATASETS)))
    return kind(
        spark, args.database or args.data, fields, args.suffix, datasets, args.registry
    )


def _ensemble(
    spark: SparkSession, args: Arguments, warehouse: Warehouse | None = None
) -> Ensemble:
    if args.rules == "parsers":
        return installed_parsers(args.min_votes)
    if args.rules == "builtin":
        return Ensemble(min_votes=args.min_votes)
    if args.rules:
        return Ensemble.from_rules(read_rule_table(spark, args.rules), args.min_votes)
    return load_ensemble(warehouse, args.min_votes)


def _field_path(text: str) -> tuple[str, str | None]:
    column, _, path = text.partition("=")
    if column not in HIT_COLUMNS:
        raise argparse.ArgumentTypeError(
            f"{column} is none of {', '.join(HIT_COLUMNS)}"
        )
    return column, path or None


def _name_list(text: str) -> list[str]:
    return [name for name in text.split(",") if name.strip()]


def _warehouse_options(parser: argparse.ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--data", help="folder of <table>.parquet")
    place.add_argument("--database", help="catalog database that holds the tables")
    parser.add_argument(
        "--suffix", default=Warehouse.suffix, help="ends each hit table's name"
    )
    parser.add_argument(
        "--namespace", default=HitFields.namespace, help="struct of nested fields"
    )
    parser.add_argument(
        "--field",
        type=_field_path,
        action="append",
        default=[],
        metavar="COLUMN=PATH",
        help="where a hit column is stored; leave PATH empty if it is not tracked",
    )
    parser.add_argument(
        "--registry",
        default=REGISTRY_TABLE,
        help="table name, a unique start of one, or the folder of a writable registry",
    )


def _detector_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--min-votes", type=int, default=1, help="votes that make a bot"
    )
    parser.add_argument(
        "--rules",
        help="a rule table's path, the output of import-rules, 'builtin' or 'parsers' (installed "
        "third-party parsers); if not set, the warehouse's rule table",
    )


def _run_date_option(parser: argparse.ArgumentParser) -> None:
    today = datetime.now(timezone.utc).date()
    parser.add_argument(
        "--run-date", type=date.fromisoformat, default=today, help="a UTC day"
    )


def _datasets_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--datasets", type=_name_list, default=",".join(DATASETS), help="sites"
    )


def _store_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store",
        required=True,
        help="writable registry; a new one starts as a copy of --registry",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trafficsift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *shared: Callable[[argparse.ArgumentParser], None]):
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in shared:
            add_options(subparser)
        return subparser

    sub = add(
        discover,
        _warehouse_options,
        _datasets_option,
        _run_date_option,
        _detector_options,
    )
    sub.add_argument(
        "--output", required=True, help="folder that gets the delta as a new version"
    )
    sub.add_argument(
        "--days", type=int, default=DISCOVERY_LOOKBACK_DAYS, help="lookback"
    )
    sub.add_argument(
        "--audit-out", help="folder that gets all new agents' votes as a new version"
    )
    sub.add_argument(
        "--header",
        default=DELTA_LAYOUT.header,
        help="names of the delta's three columns",
    )
    sub.add_argument(
        "--dry-run", action="store_true", help="report and audit, but do not publish"
    )

    sub = add(
        explore,
        _warehouse_options,
        _datasets_option,
        _run_date_option,
        _detector_options,
    )
    sub.add_argument(
        "--output", required=True, help="folder for the audit and the sections"
    )
    sub.add_argument(
        "--days", type=int, default=DISCOVERY_LOOKBACK_DAYS, help="lookback"
    )

    sub = add(
        schedule,
        _warehouse_options,
        _datasets_option,
        _run_date_option,
        _detector_options,
    )
    _store_option(sub)
    sub.add_argument(
        "--output", required=True, help="folder for the deltas and the run records"
    )
    sub.add_argument(
        "--days", type=int, default=DISCOVERY_LOOKBACK_DAYS, help="lookback of each run"
    )
    sub.add_argument(
        "--since", type=date.fromisoformat, help="if not set, the first missed run"
    )

    sub = add(merge, _warehouse_options, _store_option)
    sub.add_argument(
        "--input", required=True, help="delta files: a file, folder or pattern"
    )
    sub.add_argument(
        "--quarantine", required=True, help="folder that gets the refused lines"
    )

    sub = add(exclude, _warehouse_options, _datasets_option)
    sub.add_argument(
        "--output", required=True, help="folder that gets the hits as a new version"
    )

    sub = add(restate, _warehouse_options, _datasets_option, _run_date_option)
    sub.add_argument("--output", required=True, help="folder of the reporting table")

    sub = add(review, _warehouse_options, _run_date_option)
    sub.add_argument(
        "--output", required=True, help="folder that gets the file as a new version"
    )
    sub.add_argument("--dataset", default=DATASETS[0], help="site")
    sub.add_argument("--days", type=int, default=REVIEW_DAYS, help="lookback")
    sub.add_argument(
        "--session-gap", type=int, default=SESSION_GAP_SECONDS, help="in seconds"
    )
    sub.add_argument(
        "--contamination", type=float, default=CONTAMINATION, help="outlier share"
    )
    sub.add_argument(
        "--cutoff", type=float, default=CUTOFF, help="bot probability to exceed"
    )
    sub.add_argument(
        "--trees", type=int, default=Boosting.n_trees, help="size of the classifier"
    )
    sub.add_argument(
        "--max-training-rows", type=int, help="train on a sample of about this size"
    )
    sub.add_argument("--model", help="saved classifier to use instead of training one")
    sub.add_argument(
        "--outlier-score", choices=[SCORE, PER_FEATURE_SCORE], default=SCORE
    )

    sub = add(classify_csv, _detector_options)
    sub.set_defaults(rules="builtin")
    sub.add_argument(
        "--input", required=True, help="CSV with headers: a file, folder or pattern"
    )
    sub.add_argument(
        "--column", default="user_agent", help="column that holds the agents"
    )
    sub.add_argument("--output", help="folder that gets the verdicts as a new version")

    sub = add(import_rules)
    sub.add_argument(
        "--input", required=True, help="CSV file headed n,regex_pattern[,category]"
    )
    sub.add_argument("--detector", required=True, help="name of the pack")
    sub.add_argument(
        "--output", required=True, help="folder that gets the pack as a new version"
    )

    sub = add(stream, _warehouse_options, _datasets_option, _detector_options)
    sub.add_argument("job", choices=list(_STREAM_JOBS))
    sub.add_argument(
        "--output", required=True, help="folder for the results and the checkpoint"
    )
    sub.add_argument(
        "--interval", help="such as '5 minutes'; if not set, stop once caught up"
    )
    sub.add_argument("--store", help="writable registry, for the discover job")
    sub.add_argument("--model", help="saved classifier, for the score job")
    sub.add_argument(
        "--heartbeats", help="folder of idle sites' heartbeats, for windowed jobs"
    )

    sub = add(heartbeat)
    sub.add_argument(
        "--heartbeats", required=True, help="the folder that the streams were given"
    )
    sub.add_argument("--dataset", required=True, help="site")
    sub.add_argument(
        "--at", type=datetime.fromisoformat, required=True, help="time with a zone"
    )

    sub = add(query, _warehouse_options, _datasets_option)
    sub.add_argument(
        "name", choices=list(named_queries()), metavar="NAME", help="%(choices)s"
    )
    sub.add_argument("--output", help="new folder for the result")
    sub.add_argument(
        "--run-date", type=date.fromisoformat, help="for queries with a lookback"
    )
    sub.add_argument(
        "--model", help="saved classifier, for queries that would train one"
    )
    sub.add_argument(
        "--keep-in", help="folder for the files or model that the query writes"
    )
    return parser
