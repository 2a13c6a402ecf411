"""Maintain one-minute bars from a live trade feed.

Trades arrive in receipt order; a trade received days after its trade time still changes its
minute's bar, since there is no watermark. A trade counts once: of several copies arriving together the one
received first counts, and a copy that arrives in a later batch is a replay. The ids seen so far are kept as ranges
(:mod:`barlake.streaming.seen_ids`), so what is kept grows with the gaps between ids and not with the trades.

Bars are kept in a month-partitioned table together with the keys of their open and close trades,
so a batch's partial bars can be combined with the stored ones exactly: open and close by
``(ts, tick_id)`` order, high and low by max and min, volumes and trade counts by sums. Every row
of a rewritten month records the batch that wrote it; a replayed batch skips the months it has
already been applied to, so nothing is counted twice.
"""

from __future__ import annotations

import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.bars import assign_month
from barlake.operators.resample import bucket_start
from barlake.schemas import MONTH_KEY, TICK_SCHEMA
from barlake.session import prepare, shared_folder
from barlake.sources import store
from barlake.streaming import seen_ids

BAR_STATE_SCHEMA = (
    "timestamp timestamp, open double, high double, low double, close double, volume double, "
    "volumeNotional double, tradesDone bigint, open_ts timestamp, open_tick bigint, "
    "close_ts timestamp, close_tick bigint, batch_id bigint, "
    "ticker string, exchange string, year int, month int"
)
_GROUP = [*MONTH_KEY, "timestamp"]


def _partials(trades: DataFrame, interval: str) -> DataFrame:
    t = trades.withColumn("timestamp", bucket_start("ts", interval))
    first = F.min(F.struct("ts", "tick_id", "price"))
    last = F.max(F.struct("ts", "tick_id", "price"))
    g = assign_month(t, "timestamp").groupBy(*_GROUP).agg(
        first.alias("_o"),
        last.alias("_c"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("size").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("volumeNotional"),
        F.count(F.lit(1)).cast("bigint").alias("tradesDone"),
    )
    return g.select(
        *_GROUP,
        F.col("_o.price").alias("open"),
        "high",
        "low",
        F.col("_c.price").alias("close"),
        "volume",
        "volumeNotional",
        "tradesDone",
        F.col("_o.ts").alias("open_ts"),
        F.col("_o.tick_id").alias("open_tick"),
        F.col("_c.ts").alias("close_ts"),
        F.col("_c.tick_id").alias("close_tick"),
    )


def _combine(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct("open_ts", "open_tick", "open"))
    last = F.max(F.struct("close_ts", "close_tick", "close"))
    g = rows.groupBy(*_GROUP).agg(
        first.alias("_o"),
        last.alias("_c"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("volumeNotional").alias("volumeNotional"),
        F.sum("tradesDone").cast("bigint").alias("tradesDone"),
    )
    return g.select(
        *_GROUP,
        F.col("_o.open").alias("open"),
        "high",
        "low",
        F.col("_c.close").alias("close"),
        "volume",
        "volumeNotional",
        "tradesDone",
        F.col("_o.open_ts").alias("open_ts"),
        F.col("_o.open_tick").alias("open_tick"),
        F.col("_c.close_ts").alias("close_ts"),
        F.col("_c.close_tick").alias("close_tick"),
    )


def read_bar_state(spark: SparkSession, root: str) -> DataFrame:
    try:
        bars = spark.read.schema(BAR_STATE_SCHEMA).option("basePath", root).parquet(root)
        return bars.withColumns(store.series_names())
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return spark.createDataFrame([], BAR_STATE_SCHEMA)


def merge_trades(trades: DataFrame, batch_id: int, root: str, interval: str = "1 minute") -> None:
    """Fold one batch of new (already deduplicated) trades into the bar table at ``root``."""
    spark = trades.sparkSession
    prepare(spark)
    partial = _partials(trades, interval)
    partial = partial.checkpoint(eager=True)
    months = store.month_set(partial)
    # The table is listed once for both reads, as nothing is written in between.
    held = read_bar_state(spark, root)
    current = store.in_months(held, months)
    applied = current.where(F.col("batch_id") == batch_id).select(*MONTH_KEY).distinct()
    todo = store.month_set(months.join(applied, MONTH_KEY, "left_anti"))
    if todo.isEmpty():
        return
    pending = partial.join(todo, MONTH_KEY, "left_semi")
    base = store.in_months(held, todo).drop("batch_id")
    merged = _combine(base.unionByName(pending)).withColumn("batch_id", F.lit(int(batch_id)))
    cols = [f.strip().split(" ", 1)[0] for f in BAR_STATE_SCHEMA.split(",")]
    placed = merged.select(*cols).repartition(*store.WRITE_KEY).sortWithinPartitions(*MONTH_KEY, "timestamp")
    store.write_partitions(placed, root)


def first_copies(trades: DataFrame) -> DataFrame:
    """One row per trade id: the copy received first."""
    copy = F.struct("recv_at", "ts", "ticker", "exchange", "price", "size")
    firsts = trades.groupBy("tick_id").agg(F.min(copy).alias("_first"))
    return firsts.select(F.col("tick_id").alias("id"), F.struct("tick_id", "_first.*").alias("row"))


def resample_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    *,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``landing`` (Parquet files of trades with the declared schema)."""
    prepare(spark)
    shared_folder(spark)
    reader = spark.readStream.schema(TICK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    trades = reader.parquet(landing).where(F.col("price").isNotNull() & F.col("size").isNotNull())

    def run(batch: DataFrame, batch_id: int) -> None:
        marked = seen_ids.mark(first_copies(batch), f"{root}/_seen").checkpoint(eager=True)
        # Only the last batch of a stream can run twice. A new checkpoint counts batches from 0 again but
        # has a new query id, so its batches are never taken for ones already merged.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or checkpoint
        merge_trades(seen_ids.unseen(marked), (zlib.crc32(query.encode()) << 31) + batch_id, root, interval)
        # The ids come last: a batch that was stopped before finds the same trades new again.
        seen_ids.remember(marked, f"{root}/_seen")

    writer = trades.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """The maintained bars: ``ticker, exchange, timestamp`` and OHLCV."""
    return read_bar_state(spark, root).select(
        "ticker",
        "exchange",
        "timestamp",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "volumeNotional",
        "tradesDone",
    )
