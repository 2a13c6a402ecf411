"""The asset registry and the watchlist.

Series are ``(ticker, exchange)`` compared exactly: case and spaces matter, so a lower-case twin or a
ticker with a leading space is a series of its own. The registry keeps one row per series and never
deletes one; a series is switched off with ``is_active``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.schemas import ASSET_COLUMNS, SERIES
from barlake.session import shared_folder

DEFAULT_FREQUENCY_HOURS = 24

INSERTED = "inserted"
REACTIVATED = "reactivated"
UNCHANGED = "unchanged"
DEACTIVATED = "deactivated"
ERROR = "error"


def _ts(now: dt.datetime):
    return F.lit(now).cast("timestamp")


def active_assets(assets: DataFrame) -> DataFrame:
    """Series whose flag is true (false and NULL are both inactive)."""
    return assets.where(F.col("is_active") == F.lit(True)).select(*SERIES)


def new_asset_rows(series: DataFrame, now: dt.datetime) -> DataFrame:
    """Registry rows for new series: active, 24-hour frequency, created and updated ``now``."""
    return series.select(
        *SERIES,
        F.lit(True).alias("is_active"),
        F.lit(DEFAULT_FREQUENCY_HOURS).cast("int").alias("fetch_frequency_hours"),
        _ts(now).alias("created_at"),
        _ts(now).alias("updated_at"),
    )


def register_assets(assets: DataFrame, wanted: DataFrame, now: dt.datetime) -> DataFrame:
    """The registry after adding every wanted series it lacks; existing rows stay as they are."""
    new = wanted.select(*SERIES).distinct().join(assets.select(*SERIES), SERIES, "left_anti")
    return assets.select(*ASSET_COLUMNS).unionByName(new_asset_rows(new, now))


def set_assets_active(assets: DataFrame, keys: DataFrame, active: bool, now: dt.datetime) -> DataFrame:
    """Set the flag of the registry rows named by ``keys``; ``matched`` tells which rows matched.

    A matched row gets ``updated_at = now`` even when its flag was already so; keys without a
    registry row add nothing.
    """
    k = keys.select(*SERIES).distinct().withColumn("matched", F.lit(True))
    j = assets.join(k, SERIES, "left").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(False))
    )
    return j.select(
        *SERIES,
        F.when(F.col("matched"), F.lit(active)).otherwise(F.col("is_active")).alias("is_active"),
        "fetch_frequency_hours",
        "created_at",
        F.when(F.col("matched"), _ts(now)).otherwise(F.col("updated_at")).alias("updated_at"),
        "matched",
    )


def sync_actions(assets: DataFrame, watchlist: DataFrame, *, remove_orphans: bool = False) -> DataFrame:
    """What a watchlist sync does to each series: ``ticker, exchange, action, is_active``.

    One full outer join of the listed series with the registry. Listed and untracked: inserted;
    listed and inactive: reactivated; listed and active: unchanged; tracked, active and unlisted:
    deactivated, or ``error`` (left active) when orphans are to be removed, which is refused.
    Unlisted inactive series get no row.
    """
    listed = watchlist.select(*SERIES).distinct().withColumn("_listed", F.lit(True))
    tracked = assets.select(*SERIES, F.col("is_active").alias("_was_active")).withColumn(
        "_tracked", F.lit(True)
    )
    j = listed.join(tracked, SERIES, "full_outer")
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    is_tracked = F.coalesce(F.col("_tracked"), F.lit(False))
    was_active = F.coalesce(F.col("_was_active"), F.lit(False))
    orphan_action = F.lit(ERROR if remove_orphans else DEACTIVATED)
    action = (
        F.when(is_listed & ~is_tracked, F.lit(INSERTED))
        .when(is_listed & ~was_active, F.lit(REACTIVATED))
        .when(is_listed, F.lit(UNCHANGED))
        .when(was_active, orphan_action)
    )
    out = j.select(*SERIES, action.alias("action")).where(F.col("action").isNotNull())
    return out.withColumn("is_active", F.col("action") != F.lit(DEACTIVATED))


def apply_sync(assets: DataFrame, actions: DataFrame, now: dt.datetime) -> DataFrame:
    """The registry after a sync: inserted rows added, changed flags set with ``updated_at = now``."""
    changes = actions.where(F.col("action").isin(REACTIVATED, DEACTIVATED, INSERTED))
    j = assets.join(
        changes.select(*SERIES, "action", F.col("is_active").alias("_new")), SERIES, "left"
    )
    changed = F.col("action").isin(REACTIVATED, DEACTIVATED)
    kept = j.select(
        *SERIES,
        F.when(changed, F.col("_new")).otherwise(F.col("is_active")).alias("is_active"),
        "fetch_frequency_hours",
        "created_at",
        F.when(changed, _ts(now)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    inserted = new_asset_rows(actions.where(F.col("action") == INSERTED), now)
    return kept.unionByName(inserted)


def sync_report(actions: DataFrame) -> DataFrame:
    """Sync outcome as lists of ``ticker (exchange)`` per action, one row per action."""
    label = F.format_string("%s (%s)", F.col("ticker"), F.col("exchange"))
    return actions.groupBy("action").agg(F.sort_array(F.collect_list(label)).alias("series"))


def first_watchlist_entry(watchlist: DataFrame) -> DataFrame:
    """Per exact ticker, its watchlist entry with the smallest ``pos``, on any exchange."""
    first = F.min(F.struct("pos", "exchange", "start_date"))
    return watchlist.groupBy("ticker").agg(first.alias("_f")).select(
        "ticker",
        F.col("_f.exchange").alias("exchange"),
        F.col("_f.start_date").alias("start_date"),
        F.col("_f.pos").cast("bigint").alias("pos"),
    )


def ordered_ranks(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be unique).

    The rows are range-partitioned on ``order``; each task numbers its own rows, and the offset of
    each partition comes from a per-partition count, so no task ever holds all rows. The
    partitioned rows are checkpointed so that both uses see the same partition boundaries.
    """
    shared_folder(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    )
    counts = ranged.groupBy("_part").count()
    w_off = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("count").over(w_off), F.lit(0)).alias("_offset")
    )
    w = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(w))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_offset", "_local")
    )


def list_assets(assets: DataFrame) -> DataFrame:
    """Every registered series with its series-order rank, inactive ones included."""
    base = assets.select("ticker", "exchange", "is_active", "created_at")
    return ordered_ranks(base, ["ticker", "exchange"]).select(
        "rank", "ticker", "exchange", "is_active", "created_at"
    )


def refresh_due(assets: DataFrame, runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Active series with the time of their last completed run and whether a refresh is due.

    A series is due when it has never completed a run, or when ``fetch_frequency_hours`` (24 when
    NULL) have passed since its last completed run finished. Runs are reduced to one row per
    series before the join.
    """
    last = (
        runs.where(F.col("status") == F.lit("completed"))
        .groupBy(*SERIES)
        .agg(F.max("completed_at").alias("last_completed_at"))
    )
    active = assets.where(F.col("is_active") == F.lit(True)).select(
        *SERIES,
        F.coalesce(F.col("fetch_frequency_hours"), F.lit(DEFAULT_FREQUENCY_HOURS))
        .cast("int")
        .alias("fetch_frequency_hours"),
    )
    j = active.join(last, SERIES, "left")
    due_at = F.col("last_completed_at") + F.make_dt_interval(
        F.lit(0), F.col("fetch_frequency_hours")
    )
    return j.select(
        *SERIES,
        "fetch_frequency_hours",
        "last_completed_at",
        due_at.alias("due_at"),
        F.coalesce(due_at <= _ts(now), F.lit(True)).alias("due"),
    )
