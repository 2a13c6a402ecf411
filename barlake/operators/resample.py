"""OHLCV bars from raw trades.

A trade is placed by its trade time only (late receipt does not matter). A replayed trade (same
``tick_id``, same values, later receipt) counts once; trades with a NULL price or size are ignored.
Intervals without a trade give no bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAR_GROUP = ["ticker", "exchange", "timestamp"]


def bucket_start(ts: str, interval: str):
    """Start of the epoch-aligned interval holding ``ts`` (a whole UTC minute, hour, …)."""
    return F.window(F.col(ts), interval)["start"]


def clean_ticks(ticks: DataFrame, interval: str) -> DataFrame:
    """Valid trades, one copy per ``tick_id`` (its earliest receipt), tagged with their interval.

    The replay removal shuffles the trades once on ``tick_id``; ``WindowGroupLimit`` drops later
    copies before that exchange. The bar aggregation that follows is partial on each task, so the
    second shuffle only moves per-interval partial aggregates.
    """
    t = ticks.where(F.col("price").isNotNull() & F.col("size").isNotNull())
    w = Window.partitionBy("tick_id").orderBy(
        "recv_at", "ts", "ticker", "exchange", "price", "size", "side"
    )
    first = t.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return first.select(
        "tick_id",
        "ticker",
        "exchange",
        "ts",
        "price",
        "size",
        "side",
        bucket_start("ts", interval).alias("timestamp"),
    )


def bar_aggregates():
    """Aggregates of one bar; open and close follow ``(ts, tick_id)`` order."""
    first = F.min(F.struct("ts", "tick_id", "price"))
    last = F.max(F.struct("ts", "tick_id", "price"))
    return [
        first["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        last["price"].alias("close"),
        F.sum("size").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("volumeNotional"),
        F.count(F.lit(1)).cast("bigint").alias("tradesDone"),
    ]


def side_volumes():
    """Volume of a bar's trades by side: ``buyVolume`` and ``sellVolume``, 0 where there are none."""
    return [F.sum(F.when(F.col("side") == s, F.col("size")).otherwise(0.0)).alias(f"{s}Volume") for s in ("buy", "sell")]


def resample_bars(ticks: DataFrame, interval: str = "1 minute", extra: Sequence[Column] = ()) -> DataFrame:
    """One OHLCV bar per ``(ticker, exchange, interval start)`` that holds a trade, with ``extra`` aggregates of its trades."""
    return clean_ticks(ticks, interval).groupBy(*BAR_GROUP).agg(*bar_aggregates(), *extra)
