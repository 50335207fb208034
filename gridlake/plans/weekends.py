"""Race weekends mart: one row per car and race with its result, qualifying, laps and pit stops."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.joins import broadcast_if_small
from gridlake.operators.keys import has_key, last_by_key
from gridlake.operators.summaries import union_all
from gridlake.plans.history import latest_delivery_order_sql
from gridlake.plans.loading import audit_timestamp
from gridlake.sources.feeds import (
    CAR_KEY,
    FACTS,
    LAP_TIMES,
    PIT_STOPS,
    QUALIFYING,
    RESULTS,
    Feed,
)
from gridlake.storage import HIGH_COMPRESSION_CODEC, staged
from gridlake.tables.lakehouse import Lakehouse
from gridlake.tables.merged import MergedTable
from gridlake.tables.schemas import RACE_WEEKENDS


def refresh_race_weekends(lake: Lakehouse, file_date: date) -> None:
    """Recompute the races changed by any fact feed on or after `file_date`.

    A car's row is deleted if its only result was reassigned to another driver.
    """
    mart = lake.mart(RACE_WEEKENDS)
    date_filter = F.col("file_date") >= str(file_date)
    changes_df = union_all(
        lake.table(feed).versions().filter(date_filter).select("race_id")
        for feed in FACTS
    )
    with staged(changes_df.distinct()) as race_ids_df:
        partitions = mart.base.partitions_of(race_ids_df)
        if not partitions:
            return
        affected_df = broadcast_if_small(race_ids_df)

        def read_affected_races(table: MergedTable) -> DataFrame:
            return table.read_among(
                partitions, lambda df: df.join(affected_df, "race_id", "semi")
            )

        facts = {feed: read_affected_races(lake.table(feed)) for feed in FACTS}
        with staged(
            race_weekends(facts).withColumn("created_date", audit_timestamp()),
            HIGH_COMPRESSION_CODEC,
        ) as upserts_df:
            mart.change(
                upserts_df,
                read_affected_races(mart).join(upserts_df, list(CAR_KEY), "anti"),
                file_date,
            )


def race_weekends(facts: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one summary row per car and race found in any of the four processed fact tables."""
    valid_facts = {feed: df.filter(has_key(CAR_KEY)) for feed, df in facts.items()}
    results = last_by_key(
        valid_facts[RESULTS], CAR_KEY, latest_delivery_order_sql("result_id")
    ).selectExpr(
        *CAR_KEY,
        "constructor_id",
        "grid",
        "position",
        "points",
        "file_date AS result_date",
    )
    qualifying = last_by_key(
        valid_facts[QUALIFYING], CAR_KEY, latest_delivery_order_sql("qualify_id")
    ).selectExpr(
        *CAR_KEY, "position AS qualifying_position", "file_date AS qualifying_date"
    )
    # Cast file_date to a date, because max() on a string forces a sort-based aggregation.
    laps = valid_facts[LAP_TIMES].groupBy(*CAR_KEY)
    laps = laps.agg(
        F.expr("count(*) AS laps"),
        F.expr("min(milliseconds) AS best_lap_ms"),
        F.expr("string(max(date(file_date))) AS lap_date"),
    )
    stops = valid_facts[PIT_STOPS].groupBy(*CAR_KEY)
    stops = stops.agg(
        F.expr("count(*) AS stops"),
        F.expr("min(lap) AS first_stop_lap"),
        F.expr("sum(milliseconds) AS pit_ms"),
        F.expr("string(max(date(file_date))) AS stop_date"),
    )
    combined_df = (
        results.unionByName(qualifying, True)
        .unionByName(laps, True)
        .unionByName(stops, True)
    )
    date_cols = [name for name in combined_df.columns if name.endswith("_date")]
    value_cols = [
        name for name in combined_df.columns if name not in (*CAR_KEY, *date_cols)
    ]
    return (
        combined_df.groupBy(*CAR_KEY)
        .agg(
            *[F.max(c).alias(c) for c in value_cols],
            F.max(F.greatest(*date_cols)).alias("file_date"),
        )
        .fillna(0, ["laps", "stops"])
    )
