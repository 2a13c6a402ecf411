"""Bar transformations: from landed replies to typed bars, and the latest-write-wins merge.

Every function takes and returns DataFrames; none of them does I/O.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.body import OK, body_class, parse_body, typed_bars
from barlake.schemas import BAR_KEY, BAR_VALUES, MEASURES, MONTH_KEY, STORED_BAR_COLUMNS
from barlake.sources.landing import latest_landings
from barlake.sources.store import WRITE_KEY

DELIVERED = "delivered"
STORED = "stored"


def parse_landings(landed: DataFrame, *, latest_only: bool = True) -> DataFrame:
    """Parse each landing (by default only the latest per request) once.

    Output: ``request_id, ticker, exchange, landed_at, class, bars, n_bars, n_untimed, accepted``,
    where ``bars`` is the typed ``priceData`` of the first envelope (NULL unless the class is
    ``ok``), ``n_untimed`` counts bars without a readable time, and ``accepted`` holds for an ok
    reply whose bars all have a time. Acceptance is decided inside the row with array functions, so
    no shuffle is needed to accept or reject a request whole.
    """
    src = latest_landings(landed) if latest_only else landed
    parsed = src.select(
        "request_id", "ticker", "exchange", "landed_at", "body", parse_body("body").alias("_v")
    )
    classed = parsed.select(
        "request_id",
        "ticker",
        "exchange",
        "landed_at",
        "_v",
        body_class(F.col("_v")).alias("class"),
    )
    typed = classed.select(
        "request_id",
        "ticker",
        "exchange",
        "landed_at",
        "class",
        F.when(F.col("class") == OK, typed_bars(F.col("_v"))).alias("bars"),
    )
    return typed.withColumns(
        {
            "n_bars": F.size("bars").cast("bigint"),
            "n_untimed": F.size(F.filter("bars", lambda b: b["timestamp"].isNull())).cast(
                "bigint"
            ),
        }
    ).withColumn(
        "accepted",
        F.coalesce((F.col("class") == OK) & (F.col("n_untimed") == 0), F.lit(False)),
    )


def flatten_bars(parsed: DataFrame, *, accepted_only: bool = False) -> DataFrame:
    """One row per bar of each ok landing, with its 0-based position in the body.

    Output: ``request_id, pos, ticker, exchange, landed_at`` and the bar values. Rows are chosen by
    exploding a NULL array for the other landings rather than by a filter, so the optimizer has no
    predicate to push beneath the parse (which would evaluate it twice).
    """
    keep = F.col("accepted") if accepted_only else F.col("class") == OK
    exploded = parsed.select(
        "request_id",
        "ticker",
        "exchange",
        "landed_at",
        F.posexplode(F.when(keep, F.col("bars"))).alias("pos", "bar"),
    )
    return exploded.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        "ticker",
        "exchange",
        "landed_at",
        *[F.col("bar")[c].alias(c) for c in BAR_VALUES],
    )


def accepted_bars(parsed: DataFrame) -> DataFrame:
    """Bars of accepted requests only, each placed in its UTC month."""
    return assign_month(flatten_bars(parsed, accepted_only=True))


def assign_month(bars: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add the UTC ``year`` and ``month`` of each bar's time (the session zone must be UTC)."""
    return bars.withColumns(
        {"year": F.year(ts).cast("int"), "month": F.month(ts).cast("int")}
    )


def union_bar_batches(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stack stored and delivered bars by column name; a column missing on one side is NULL."""
    s = stored.select(*STORED_BAR_COLUMNS).withColumn("source", F.lit(STORED))
    d = delivered.select(
        "request_id", "pos", "ticker", "exchange", *BAR_VALUES
    ).withColumn("source", F.lit(DELIVERED))
    cols = [
        "source",
        "request_id",
        "pos",
        "ticker",
        "exchange",
        "year",
        "month",
        *BAR_VALUES,
    ]
    u = s.unionByName(d, allowMissingColumns=True)
    return u.select(
        "source",
        F.col("request_id").cast("bigint"),
        F.col("pos").cast("int"),
        *cols[3:],
    )


def winner_order(extra: list[str] | None = None) -> list[Column]:
    """Latest write first: larger request, later landing, later position; imported rows last.

    The bar values break the remaining ties so that the choice among differing stored copies is
    deterministic and a rerun picks the same row.
    """
    cols = ["request_id", "landed_at", "pos"] + (extra or [])
    order = [F.col(c).desc_nulls_last() for c in cols if c]
    order += [F.col(c).desc_nulls_last() for c in MEASURES + ["tradesDone"]]
    return order


def with_provenance(bars: DataFrame) -> DataFrame:
    """Add NULL provenance columns to bars that have none (imported rows)."""
    kinds = {"request_id": "bigint", "landed_at": "timestamp", "pos": "int"}
    missing = {c: F.lit(None).cast(t) for c, t in kinds.items() if c not in bars.columns}
    return bars.withColumns(missing) if missing else bars


def dedup_latest(bars: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep one whole row per key (default the bar key): the latest write wins, NULLs included."""
    key = key or BAR_KEY
    bars = with_provenance(bars)
    w = Window.partitionBy(*key).orderBy(*winner_order())
    return bars.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_months(delivered: DataFrame, stored: DataFrame, *, incoming_wins: bool = False) -> DataFrame:
    """Merge delivered bars into the stored rows of the months they touch.

    ``delivered`` holds month-assigned bars with provenance; ``stored`` the rows of the touched
    months (any may carry provenance from earlier merges). The result has one row per
    ``(month key, timestamp)``; the row with the latest provenance wins whole.

    The data is shuffled once, hash-partitioned by series and year; the window over
    ``(month key, timestamp)`` and the month-partitioned write reuse that partitioning and sort, so
    the result can be written with ``presorted=True``. A year holds at most one row per minute
    after the merge, which bounds the work of any one task. With ``incoming_wins`` every row of
    ``delivered`` beats every stored row, whatever the provenance.
    """
    d = delivered.withColumn("_incoming", F.lit(1))
    s = stored.withColumn("_incoming", F.lit(0))
    u = with_provenance(d).unionByName(with_provenance(s), allowMissingColumns=True)
    u = u.repartition(*WRITE_KEY)
    order = winner_order()
    if incoming_wins:
        order = [F.col("_incoming").desc()] + order
    w = Window.partitionBy(*MONTH_KEY, "timestamp").orderBy(*order)
    return u.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_incoming")


def dedup_exact(df: DataFrame) -> DataFrame:
    """Remove rows identical in every column (NULLs compare equal), keeping one copy."""
    return df.dropDuplicates()


def misfiled_bars(stored: DataFrame) -> DataFrame:
    """Stored rows whose folder month is not the UTC month of their timestamp."""
    b = stored.select(
        "ticker",
        "exchange",
        "timestamp",
        F.col("year").alias("folder_year"),
        F.col("month").alias("folder_month"),
        F.year("timestamp").cast("int").alias("bar_year"),
        F.month("timestamp").cast("int").alias("bar_month"),
    )
    return b.where(
        (F.col("folder_year") != F.col("bar_year")) | (F.col("folder_month") != F.col("bar_month"))
    )


def last_by_time(value: str, ts: str = "timestamp") -> Column:
    """Value of the row with the latest time in the group (NULL if that value is NULL)."""
    return F.max(F.struct(F.col(ts), F.col(value)))[value]
