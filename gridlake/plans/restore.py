"""Restore a lakehouse from the archive by landing raw deliveries or backfilling its tables."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from gridlake.operators.layout import bucket_for_write
from gridlake.plans import history
from gridlake.plans.ingest import DEFAULT_DATA_SOURCE, SIGN_OFF
from gridlake.plans.loading import audit_timestamp
from gridlake.plans.maintenance import seal
from gridlake.plans.transform import recompute_standings
from gridlake.session import run_concurrently
from gridlake.sources.archive import Archive
from gridlake.sources.feeds import FEEDS, Feed
from gridlake.sources.raw import RawZone
from gridlake.tables.lakehouse import Lakehouse
from gridlake.tables.schemas import (
    MARTS,
    RACE_RESULTS,
    RACE_SEASONS,
    SCORED_RESULTS,
    STANDINGS,
)


def land_archive(
    archive: Archive,
    raw: RawZone,
    feeds: Sequence[Feed] = FEEDS,
    file_dates: Collection[date] | None = None,
) -> list[date]:
    """Write archived deliveries to the raw zone and return the dates written.

    All deliveries are written unless `file_dates` is given.
    """

    def land_feed(feed: Feed) -> list[date]:
        df = archive.rows(feed)
        if file_dates is not None:
            df = df.filter(F.col("file_date").isin(list(file_dates)))
        return raw.land(feed, df)

    return sorted(
        {
            day
            for dates in run_concurrently(raw.spark, land_feed, feeds)
            for day in dates
        }
    )


def backfill(
    archive: Archive, lake: Lakehouse, data_source: str = DEFAULT_DATA_SOURCE
) -> None:
    """Backfill empty layers to the state that processing every archived delivery would produce.

    Each table is written once, regardless of history length. Weekly runs can resume from there.
    """
    if existing_tables := [table.name for table in lake.tables() if table.exists()]:
        raise FileExistsError(
            f"a backfill needs empty layers, but found {', '.join(existing_tables)}"
        )

    def load_processed(feed: Feed) -> None:
        audit_cols = {
            "data_source": F.lit(data_source),
            "ingestion_date": audit_timestamp(),
        }
        table = lake.table(feed)
        if table.spec.merged:
            spec = table.spec
            partition_sizes = table.base.partitions_of(archive.history(feed))
            facts_df = history.read_bucketed_facts(
                archive,
                feed,
                lambda df: bucket_for_write(
                    df, spec.partition, spec.key_run, partition_sizes
                ),
            )
            table.fill(
                feed.as_delivered(facts_df).withColumns(audit_cols), shuffle=False
            )
        else:
            table.overwrite(
                feed.as_delivered(history.stored(archive, feed)).withColumns(audit_cols)
            )

    def load_results_and_standings() -> None:
        mart = lake.mart(RACE_RESULTS)
        mart.fill(history.race_results(archive), shuffle=False)
        lake.mart(RACE_SEASONS).overwrite(
            mart.read().select(*RACE_SEASONS.columns).distinct()
        )
        for spec in STANDINGS:
            lake.mart(spec).create()
            recompute_standings(lake, spec, mart.base.partitions())

    def load_scored_results() -> None:
        lake.mart(SCORED_RESULTS).fill(history.scored_results(archive))

    def mark_processed(file_date: date) -> None:
        feed_names = [feed.name for feed in archive.delivered(file_date)]
        seal(lake, file_date)
        lake.ingest_log.credit(file_date, [*feed_names, SIGN_OFF])
        lake.transform_log.credit(file_date, [spec.name for spec in MARTS])

    dates = archive.dates(*FEEDS)
    lake.processed.create()
    lake.presentation.create()
    jobs = [
        load_results_and_standings,
        load_scored_results,
        *(partial(load_processed, f) for f in FEEDS),
    ]
    run_concurrently(lake.spark, operator.call, jobs)
    for file_date in dates:
        mark_processed(file_date)
