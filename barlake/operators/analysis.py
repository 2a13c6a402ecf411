"""Series built from minute bars for charts, models and plausibility checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.bars import assign_month, winner_order, with_provenance
from barlake.schemas import BAR_KEY, MEASURES, MONTH_KEY, SERIES

_DAY = [*SERIES, "day"]
_MINUTE_MICROS = 60_000_000


def _daily_bars(bars: DataFrame, slot: Column) -> DataFrame:
    """One bar per series and ``slot`` (its latest time, latest write), partitioned by series and UTC day."""
    placed = with_provenance(bars).withColumns({"day": F.to_date("timestamp"), "_slot": slot})
    latest = Window.partitionBy(*_DAY, "_slot").orderBy(F.col("timestamp").desc(), *winner_order())
    ranked = placed.repartition(*_DAY).withColumn("_rn", F.row_number().over(latest))
    return ranked.where("_rn = 1").drop("_rn")


def daily_summary(bars: DataFrame) -> DataFrame:
    """Each series per UTC day: prices, sums, average price, return since its previous day, volatility.

    Volatility is the root of the summed squared log returns between bars exactly one minute apart. The
    bars are shuffled once by series and day; only the daily rows are shuffled again, for the returns.
    """
    b = _daily_bars(bars, F.col("timestamp")).withColumn("_us", F.unix_micros("timestamp"))
    minute_ago = Window.partitionBy(*_DAY).orderBy("_us").rangeBetween(-_MINUTE_MICROS, -_MINUTE_MICROS)
    b = b.withColumn("_before", F.max("close").over(minute_ago))
    positive = (F.col("close") > 0) & (F.col("_before") > 0)
    step = F.when(positive, F.log(F.col("close") / F.col("_before")))
    both = F.col("volume").isNotNull() & F.col("volumeNotional").isNotNull()
    days = b.groupBy(*_DAY).agg(
        F.count(F.lit(1)).alias("bars"),
        F.min(F.struct("timestamp", "open"))["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(F.struct("timestamp", "close"))["close"].alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("volumeNotional").alias("volumeNotional"),
        F.sum("tradesDone").alias("tradesDone"),
        F.try_divide(F.sum(F.when(both, F.col("volumeNotional"))), F.sum(F.when(both, F.col("volume")))).alias("vwap"),
        F.sqrt(F.sum(step * step)).alias("volatility"),
    )
    previous = F.lag("close").over(Window.partitionBy(*SERIES).orderBy("day"))
    returns = days.withColumn("day_return", F.try_divide(F.col("close"), previous) - 1)
    return returns.select(
        *_DAY, "bars", "open", "high", "low", "close", "volume", "volumeNotional", "tradesDone",
        "vwap", "day_return", "volatility",
    )


def regular_minutes(bars: DataFrame) -> DataFrame:
    """One row per minute from each day's first bar to its last; gaps carry the last close forward.

    Filled minutes hold that close as all four prices and no volume. Nothing is carried over midnight.
    """
    b = _daily_bars(bars, F.date_trunc("minute", "timestamp"))
    by_time = Window.partitionBy(*_DAY).orderBy("_slot")
    one_minute = F.expr("INTERVAL 1 MINUTE")
    upto = F.coalesce(F.lead("_slot").over(by_time) - one_minute, F.col("_slot"))
    carried = F.last("close", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    spread = b.withColumns({"_upto": upto, "_carried": carried}).withColumn(
        "_minute", F.explode(F.sequence("_slot", "_upto", one_minute))
    )
    filled = F.col("_minute") != F.col("_slot")
    prices = [F.when(filled, F.col("_carried")).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")]
    sums = [F.when(filled, F.lit(0)).otherwise(F.col(c)).alias(c) for c in ("volume", "volumeNotional", "tradesDone")]
    return spread.select(*SERIES, F.col("_minute").alias("timestamp"), *prices, *sums, filled.alias("filled"))


def compare_with_trades(vendor: DataFrame, traded: DataFrame) -> DataFrame:
    """Per series-month, how the vendor's bars agree with bars built from trades.

    Both inputs have one row per series and time.
    """
    v = vendor.select(*BAR_KEY, F.struct("high", "low", "close", "volume").alias("v"))
    t = traded.select(*BAR_KEY, F.struct("high", "low", "close", "volume").alias("t"))
    both = F.col("v").isNotNull() & F.col("t").isNotNull()
    outside = (F.col("t.high") > F.col("v.high")) | (F.col("t.low") < F.col("v.low"))
    gap = F.try_divide(F.abs(F.col("t.close") - F.col("v.close")), F.abs("v.close"))
    measured = both & F.col("v.volume").isNotNull()
    return assign_month(v.join(t, BAR_KEY, "full_outer")).groupBy(*MONTH_KEY).agg(
        F.count_if(both).alias("minutes_both"),
        F.count_if(F.col("t").isNull()).alias("vendor_only"),
        F.count_if(F.col("v").isNull()).alias("trades_only"),
        F.count_if(both & outside).alias("outside_range"),
        F.max(gap).alias("max_close_gap"),
        F.sum(F.when(measured, F.col("v.volume"))).alias("vendor_volume"),
        F.sum(F.when(measured, F.col("t.volume"))).alias("trade_volume"),
    )


def implausible_bars(bars: DataFrame) -> DataFrame:
    """The bars whose numbers cannot be right, each with all its ``reasons``."""
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    _, high, low, _ = prices

    def some(conditions: list[Column]) -> Column:
        found = conditions[0]
        for c in conditions[1:]:
            found = found | c
        return found

    rules = {
        "missing_price": some([p.isNull() for p in prices]),
        "price_not_positive": some([p <= 0 for p in prices]),
        "outside_range": some([high < low] + [c for p in (prices[0], prices[3]) for c in (p > high, p < low)]),
        "negative_volume": some([F.col(c) < 0 for c in (MEASURES[4], MEASURES[5], "tradesDone")]),
    }
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return bars.withColumn("reasons", reasons).where(F.size("reasons") > 0)
