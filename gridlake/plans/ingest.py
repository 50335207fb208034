"""Ingestion of one delivery's raw files into the processed layer."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.keys import first_by_key
from gridlake.operators.layout import BUCKET_COLUMN
from gridlake.plans.loading import audit_timestamp, merge_delivery
from gridlake.sources.archive import Archive
from gridlake.sources.feeds import CAR_KEY, FEEDS, RESULTS, Feed
from gridlake.sources.raw import RawZone
from gridlake.tables.lakehouse import Lakehouse
from gridlake.tables.merged import MergedTable
from gridlake.tables.schemas import stored_fields

logger = logging.getLogger(__name__)

DEFAULT_DATA_SOURCE = "timing_api"

# Completion marker: the final step logged, after every feed of a delivery is stored.
SIGN_OFF = "sign_off"

_MAX_ID = 2**63 - 1


def with_audit_columns(
    df: DataFrame, data_source: str, file_date: date, now: datetime | None = None
) -> DataFrame:
    """Add audit columns for the data source, delivery date and ingestion time."""
    return df.withColumns(
        {
            "data_source": F.lit(data_source),
            "file_date": F.lit(str(file_date)),
            "ingestion_date": audit_timestamp(now),
        }
    )


def deduplicate_results(results: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the row with the lowest result id per race, driver and `within` group."""
    return first_by_key(results, [*CAR_KEY, *within], f"coalesce(result_id, {_MAX_ID})")


def ingest_feed(
    lake: Lakehouse,
    feed: Feed,
    file_date: date,
    data_source: str = DEFAULT_DATA_SOURCE,
    source: RawZone | Archive | None = None,
) -> None:
    """Load one feed of one delivery from `source`, which defaults to the lakehouse's raw zone.

    Dimensions are overwritten. Facts are deduplicated and then upserted by key; the last write
    wins, even if its delivery is older. Reruns are idempotent except for `ingestion_date`.
    """
    table = lake.table(feed)
    df = feed.conform((source or lake.raw).read(feed, file_date))
    if table.spec.snapshot:
        table.overwrite(with_audit_columns(df, data_source, file_date))
    else:
        delivery_df = with_audit_columns(
            _deduplicate_for_write(df, feed, table), data_source, file_date
        )
        merge_delivery(table, delivery_df, file_date)


def ingest_delivery(
    lake: Lakehouse,
    file_date: date,
    data_source: str = DEFAULT_DATA_SOURCE,
    source: RawZone | Archive | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> list[Feed]:
    """Load one delivery's feeds concurrently and return the feeds it contained.

    A missing delivery or feed is a no-op. Feeds completed by an earlier run are skipped.

    Raises:
        DeliveryFailed: If a feed fails; the remaining feeds are still loaded.
    """
    delivered_feeds = (source or lake.raw).delivered(file_date, feeds)
    steps = {
        feed.name: partial(ingest_feed, lake, feed, file_date, data_source, source)
        for feed in delivered_feeds
    }
    if lake.ingest_log.unfinished(file_date, steps):
        lake.processed.create()
        # A late-arriving feed invalidates the marts already built for this delivery.
        lake.transform_log.reopen(file_date)
        lake.ingest_log.run(file_date, steps)
    if delivered_feeds:
        lake.ingest_log.run(
            file_date, {SIGN_OFF: lambda: logger.info("ingested %s", file_date)}
        )
    return delivered_feeds


def _deduplicate_for_write(df: DataFrame, feed: Feed, table: MergedTable) -> DataFrame:
    """Deduplicate rows, reusing the shuffle that buckets them for the target table."""
    if feed is not RESULTS:
        return table.bundle(df).distinct().drop(BUCKET_COLUMN)
    fields = stored_fields(feed)
    # Every column is stored, and aggregating one struct is twice as fast as aggregating each column.
    packed_df = table.bundle(df.select(*fields), CAR_KEY).selectExpr(
        *CAR_KEY, BUCKET_COLUMN, "result_id", f"struct({', '.join(fields)}) AS result"
    )
    return deduplicate_results(packed_df, within=[BUCKET_COLUMN]).select("result.*")
