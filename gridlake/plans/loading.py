"""Idempotent upsert of one delivery into a stored table."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable
from contextlib import ExitStack
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.times import as_utc
from gridlake.operators.joins import broadcast_if_small
from gridlake.operators.keys import find_duplicate_keys, split_duplicate_keys
from gridlake.session import run_concurrently
from gridlake.storage import HIGH_COMPRESSION_CODEC, staged
from gridlake.tables.merged import MergeImpact, MergedTable
from gridlake.tables.schemas import build_quarantine_spec
from gridlake.tables.table import Table

logger = logging.getLogger(__name__)


def audit_timestamp(now: datetime | None = None) -> Column:
    """Return the UTC timestamp for audit columns: `now` if given, otherwise the current time."""
    return F.lit(as_utc(now or datetime.now().astimezone()))


def merge_delivery(
    table: MergedTable,
    df: DataFrame,
    file_date: date,
    impact_fn: Callable[[DataFrame], MergeImpact] | None = None,
) -> None:
    """Upsert a delivery idempotently, even for rows with null keys.

    Rows that share a key have no tiebreaker, so all are quarantined and any existing row is kept.
    `impact_fn` optionally replaces `table.footprint` for computing the valid rows' merge impact,
    which happens before any write. Rows are written without a shuffle, so bucket them with
    `table.bundle` first unless the table has few partitions.
    """
    quarantine = Table(table.database, build_quarantine_spec(table.spec))
    keys = table.spec.keys
    with ExitStack() as stack:
        valid_df = df = stack.enter_context(staged(df, HIGH_COMPRESSION_CODEC))
        update_quarantine = partial(quarantine.drop_partitions, [str(file_date)])
        impact = None if impact_fn else table.quick_footprint(df)
        if impact is None:
            duplicate_keys = stack.enter_context(staged(find_duplicate_keys(df, keys)))
            if not duplicate_keys.isEmpty():
                logger.info(
                    "delivery %s: ambiguous rows go to %s", file_date, quarantine.name
                )
                valid_df, rejected_df = split_duplicate_keys(
                    df, keys, broadcast_if_small(duplicate_keys)
                )
                update_quarantine = partial(
                    quarantine.write_partition, str(file_date), rejected_df
                )
            impact = (impact_fn or partial(table.footprint, unambiguous=True))(valid_df)
        merge = partial(
            table.merge_within, impact, valid_df, delivery=file_date, shuffle=False
        )
        table.database.create()
        run_concurrently(table.spark, operator.call, [merge, update_quarantine])
