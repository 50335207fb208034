"""The command line: run the jobs on a lakehouse, and query it."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans import ingest, maintenance, transform, weekends, weekly
from gridlake.plans.restore import backfill, land_archive
from gridlake.quality.stored import check_lakehouse
from gridlake.query_index import discover_queries
from gridlake.reports import dominance
from gridlake.reports.dominance import (
    DRIVERS_OF_THE_DECADE,
    TEAMS_OF_ALL_TIME,
    TEAMS_OF_THE_DECADE,
)
from gridlake.session import build_session
from gridlake.sources.archive import Archive
from gridlake.tables.lakehouse import Lakehouse
from gridlake.tables.run_log import DeliveryFailedError
from gridlake.tables.schemas import SCORED_RESULTS

logger = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dominant-drivers": lambda df: dominance.get_dominant_competitors(
        df, DRIVERS_OF_THE_DECADE
    ),
    "dominant-teams": lambda df: dominance.get_dominant_competitors(
        df, TEAMS_OF_THE_DECADE
    ),
    "ranked-drivers": lambda df: dominance.rank_competitors(df, DRIVERS_OF_THE_DECADE),
    "ranked-teams": lambda df: dominance.rank_competitors(df, TEAMS_OF_ALL_TIME),
    "driver-trend": lambda df: dominance.get_top_competitor_trends(
        df, DRIVERS_OF_THE_DECADE
    ),
    "team-trend": lambda df: dominance.get_top_competitor_trends(df, TEAMS_OF_ALL_TIME),
    "decades": dominance.teams_by_decade,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a delivery fails, so a scheduler can alert on it."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not args.root and args.command != "query":
        parser.error(f"{args.command} needs --root")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridlake").setLevel(logging.INFO)
    try:
        result_df = _run(spark or build_session(args.master), args)
    except DeliveryFailedError as exc:
        logger.error("%s; run the same command again to resume", exc)
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.command == "query":
        return discover_queries()[args.query](spark, args.archive)
    lake = Lakehouse(spark, args.root, args.name)
    match args.command:
        case "land":
            landed_dates = land_archive(Archive(lake.spark, args.archive), lake.raw)
            logger.info(
                "landed the deliveries of %s", ", ".join(map(str, landed_dates))
            )
        case "backfill":
            backfill(Archive(lake.spark, args.archive), lake, args.data_source)
        case "ingest":
            ingest.ingest_delivery(lake, args.file_date, args.data_source)
        case "transform":
            transform.transform_delivery(lake, args.file_date)
        case "process":
            weekly.process_delivery(lake, args.window_end, args.data_source, args.rerun)
        case "replay":
            time_range = (args.start, args.end)
            run_log = weekly.replay_windows(
                lake, *time_range, args.data_source, args.rerun
            )
            return run_log.orderBy("file_date", "table_name")
        case "weekends":
            weekends.refresh_race_weekends(lake, args.file_date)
        case "compact":
            logger.info(
                "partitions rewritten: %s", maintenance.compact(lake, args.before)
            )
        case "reset":
            lake.reset()
        case "withdraw":
            weekly.withdraw_delivery(lake, args.file_date, args.data_source, args.yes)
        case "check":
            check_results = check_lakehouse(spark, lake.root)
            failed_checks = check_results.filter(
                "missing_rows + surplus_rows + duplicate_keys > 0"
            )
            return failed_checks.orderBy("table_name", "race_id")
        case "runs":
            return lake.run_history().orderBy("logged_at", ascending=False)
        case "totals":
            return lake.totals().orderBy("layer", "table_name")
        case "report":
            return REPORTS[args.report](lake.mart(SCORED_RESULTS).read())
        case "sql":
            lake.attach()
            return lake.spark.sql(args.query)
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridlake", description=__doc__)
    parser.add_argument("--root", help="the folder of the lakehouse")
    parser.add_argument(
        "--name", default="racing", help="the prefix of its database names"
    )
    parser.add_argument("--master", help="a Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)

    load_options = argparse.ArgumentParser(add_help=False)
    load_options.add_argument(
        "--data-source", default=ingest.DEFAULT_DATA_SOURCE, help="who sent it"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--show", type=int, default=100, help="how many rows to print"
    )
    output_options.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )

    def add_command(
        name: str, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )

    add_command("land", "restore raw deliveries from an archive").add_argument(
        "archive"
    )
    add_command(
        "backfill", "build all tables from an archive", load_options
    ).add_argument("archive")
    ingest_parser = add_command(
        "ingest", "load one delivery into the processed layer", load_options
    )
    ingest_parser.add_argument("file_date", type=date.fromisoformat)
    transform_parser = add_command(
        "transform", "refresh the marts for one ingested delivery"
    )
    transform_parser.add_argument("file_date", type=date.fromisoformat)
    process_parser = add_command(
        "process", "run or resume the weekly job", load_options
    )
    process_parser.add_argument("window_end", type=datetime.fromisoformat)
    replay_parser = add_command(
        "replay",
        "run the weekly job for each week of a range",
        load_options,
        output_options,
    )
    replay_parser.add_argument("start", type=datetime.fromisoformat)
    replay_parser.add_argument("end", type=datetime.fromisoformat)
    for job_parser in (process_parser, replay_parser):
        job_parser.add_argument(
            "--rerun", action="store_true", help="repeat finished steps too"
        )
    weekends_parser = add_command(
        "weekends", "refresh the weekend mart from an ingested delivery on"
    )
    weekends_parser.add_argument("file_date", type=date.fromisoformat)
    compact_parser = add_command("compact", "fold recent merges into their tables")
    compact_parser.add_argument(
        "--before", type=date.fromisoformat, help="spare later deliveries"
    )
    reset_parser = add_command("reset", "empty the processed and presentation layers")
    withdraw_parser = add_command(
        "withdraw", "rebuild the lakehouse without one delivery", load_options
    )
    withdraw_parser.add_argument("file_date", type=date.fromisoformat)
    for destructive_parser in (reset_parser, withdraw_parser):
        destructive_parser.add_argument(
            "--yes", action="store_true", required=True, help="confirm it"
        )
    add_command(
        "check",
        "list the races whose stored rows differ from the raw deliveries",
        output_options,
    )
    add_command("runs", "list the outcome of every step, newest first", output_options)
    add_command("totals", "count every stored table", output_options)
    add_command("report", "run a dominance report", output_options).add_argument(
        "report", choices=REPORTS
    )
    add_command("sql", "query the stored tables", output_options).add_argument("query")
    query_parser = add_command(
        "query", "run one of the queries on an archive", output_options
    )
    query_parser.add_argument(
        "query", choices=sorted(discover_queries()), metavar="query"
    )
    query_parser.add_argument("archive")
    return parser
