"""Audits of landings, deliveries and the store, for the people who run the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.body import OK, body_class, parse_body
from barlake.functions.layout import minutes_in_month
from barlake.operators.requests import validation_error
from barlake.schemas import BAR_KEY, MONTH_KEY, SERIES, STORED_BAR_COLUMNS
from barlake.sources.landing import latest_landings


def classify_landings(landed: DataFrame) -> DataFrame:
    """Class of every landing, repeated landings included: ``request_id, landed_at, class``."""
    parsed = landed.select("request_id", "landed_at", "body", parse_body("body").alias("_v"))
    return parsed.select("request_id", "landed_at", body_class(F.col("_v")).alias("class"))


def repeated_landings(landed: DataFrame) -> DataFrame:
    """Requests whose reply landed more than once, and how many distinct texts the copies hold.

    Landings are counted first on ``request_id`` alone; only the rows of repeated requests are
    then compared by body text, so the bodies of single landings are never shuffled for it.
    """
    counts = landed.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).where(F.col("landings") >= 2)
    repeated = landed.join(counts.select("request_id"), "request_id", "left_semi")
    distinct = repeated.groupBy("request_id").agg(
        F.count_distinct("body").cast("bigint").alias("distinct_bodies")
    )
    return counts.join(distinct, "request_id").select(
        "request_id", "landings", "distinct_bodies", "first_landed_at", "last_landed_at"
    )


def untimed_requests(parsed: DataFrame) -> DataFrame:
    """Ok latest landings holding a bar without a readable time."""
    return parsed.where((F.col("class") == OK) & (F.col("n_untimed") > 0)).select(
        "request_id", F.col("n_bars").alias("bars"), F.col("n_untimed").alias("bars_without_time")
    )


def rejected_landings(landed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Latest landings that ingestion rejects, with the body and the reason."""
    reason = F.when(F.col("class") != OK, F.col("class")).otherwise(F.lit("bar_without_time"))
    bad = parsed.where(~F.col("accepted")).select(
        "request_id", "landed_at", reason.alias("reason")
    )
    return latest_landings(landed).join(bad, ["request_id", "landed_at"]).select(
        "request_id", "ticker", "exchange", "landed_at", "reason", "body"
    )


def ignored_envelopes(landed: DataFrame) -> DataFrame:
    """Ok latest landings with two or more envelopes, and the bars the later envelopes hold.

    Rows are chosen by exploding a NULL array for the others, so that no filter is pushed beneath the parse.
    """
    latest = latest_landings(landed).select("request_id", "body", parse_body("body").alias("_v"))
    held = F.transform("_v.envelopes", lambda e: F.coalesce(F.array_size(e["priceData"]), F.lit(0)).cast("bigint"))
    counted = latest.select("request_id", F.when(body_class(F.col("_v")) == OK, held).alias("_held"))
    later = F.aggregate(F.slice("_held", 2, F.size("_held")), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    found = F.struct(F.size("_held").cast("bigint").alias("envelopes"), later.alias("ignored_bars"))
    return counted.select("request_id", F.explode(F.when(F.size("_held") >= 2, F.array(found))).alias("_found")).select(
        "request_id", "_found.*"
    )


def failure_reasons(requests: DataFrame, landed: DataFrame, parsed: DataFrame) -> DataFrame:
    """The first reason each request fails ingestion (or ``ok``), counted per reason."""
    p = parsed.select(
        "request_id", F.col("class").alias("_class"), F.col("n_untimed").alias("_untimed")
    )
    has_body = landed.select("request_id").distinct().withColumn("_has_body", F.lit(True))
    j = requests.select(
        "request_id", validation_error().alias("_error")
    ).join(has_body, "request_id", "left").join(p, "request_id", "left")
    reason = (
        F.when(F.col("_error").isNotNull(), F.lit("invalid_request"))
        .when(F.col("_has_body").isNull(), F.lit("no_body"))
        .when(F.col("_class") != OK, F.col("_class"))
        .when(F.col("_untimed") > 0, F.lit("bar_without_time"))
        .otherwise(F.lit("ok"))
    )
    return j.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).cast("bigint").alias("requests"))


def bars_outside_window(windows: DataFrame, bars: DataFrame) -> DataFrame:
    """Delivered bars whose UTC date lies outside the window their request asked for."""
    j = bars.select("request_id", "pos", "timestamp").join(
        windows.select("request_id", "window_start", "window_end"), "request_id"
    )
    d = F.to_date("timestamp")
    outside = (F.col("window_start").isNotNull() & (d < F.col("window_start"))) | (
        F.col("window_end").isNotNull() & (d > F.col("window_end"))
    )
    return j.where(outside).select("request_id", "pos", "timestamp", "window_start", "window_end")


def bar_corrections(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Bar keys that both the store and a new delivery hold, and whether the close changes.

    Each side is reduced to one row per key before the join, so the join never multiplies rows.
    """
    s = stored.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_stored"),
        F.min("close").alias("stored_close_min"),
        F.max("close").alias("stored_close_max"),
        F.count_if(F.col("close").isNull()).alias("_null_closes"),
        F.count("close").alias("_closes"),
    )
    d = delivered.select(*BAR_KEY, "request_id", "pos", "close")
    d_count = d.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_delivered"),
        F.max(F.struct("request_id", "pos", "close"))["close"].alias("new_close"),
    )
    j = s.join(d_count, BAR_KEY)
    nc = F.col("new_close")
    changed = (
        ((F.col("_null_closes") > 0) & nc.isNotNull())
        | ((F.col("_closes") > 0) & nc.isNull())
        | (F.col("stored_close_min") != nc)
        | (F.col("stored_close_max") != nc)
    )
    return j.select(
        *BAR_KEY,
        "n_stored",
        "n_delivered",
        "stored_close_min",
        "stored_close_max",
        "new_close",
        F.coalesce(changed, F.lit(False)).alias("changed"),
    )


def month_coverage(stored: DataFrame) -> DataFrame:
    """How complete each stored folder month is against the minutes the month has."""
    g = stored.groupBy(*MONTH_KEY).agg(
        F.count_distinct("timestamp").cast("bigint").alias("distinct_minutes"),
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
    )
    mim = minutes_in_month("year", "month")
    return g.select(
        *MONTH_KEY,
        "distinct_minutes",
        mim.alias("minutes_in_month"),
        (F.col("distinct_minutes") / mim).cast("double").alias("coverage"),
        (F.col("distinct_minutes") == mim).alias("complete"),
        "first_bar",
        "last_bar",
    )


def untracked_series(stored: DataFrame, assets: DataFrame) -> DataFrame:
    """Series with stored bars and no registry row (compared exactly)."""
    g = stored.groupBy(*SERIES).agg(
        F.count_distinct("year", "month").cast("bigint").alias("months"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
    )
    return g.join(assets.select(*SERIES), SERIES, "left_anti")


def minute_gaps(stored: DataFrame) -> DataFrame:
    """Runs of missing minutes inside each stored folder month, between its first and last bar.

    One row per run: the first and last missing minute and how many minutes are missing. The
    window runs per folder month, so no task ever sees more than a month of one series. Repeated
    minutes are not removed first: a repeat steps by zero minutes and never opens a run, so the
    rows need only the one shuffle the window makes.
    """
    minutes = stored.select(*MONTH_KEY, F.date_trunc("minute", "timestamp").alias("minute"))
    w = Window.partitionBy(*MONTH_KEY).orderBy("minute")
    stepped = minutes.withColumn("_prev", F.lag("minute").over(w))
    step = (F.unix_seconds("minute") - F.unix_seconds("_prev")) / 60
    gaps = stepped.where(F.col("_prev").isNotNull() & (step > 1))
    return gaps.select(
        *MONTH_KEY,
        (F.col("_prev") + F.expr("INTERVAL 1 MINUTE")).alias("gap_start"),
        (F.col("minute") - F.expr("INTERVAL 1 MINUTE")).alias("gap_end"),
        (step - 1).cast("bigint").alias("missing_minutes"),
    )


def archive_drift(progress: DataFrame, stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Each month the ledger marks archived, with the rows that only its store or only its archive holds.

    Equal rows are counted on both sides first, so copies pair off one by one and NULLs are equal.
    """
    months = progress.where("archived").select(*MONTH_KEY)
    sides = [
        rows.select(*STORED_BAR_COLUMNS, F.lit(s).alias("_s"), F.lit(a).alias("_a")).join(months, MONTH_KEY, "left_semi")
        for rows, s, a in ((stored, 1, 0), (archived, 0, 1))
    ]
    pairs = sides[0].unionByName(sides[1]).groupBy(*STORED_BAR_COLUMNS).agg(F.sum("_s").alias("_s"), F.sum("_a").alias("_a"))
    counts = pairs.groupBy(*MONTH_KEY).agg(
        F.sum("_s").alias("store_rows"),
        F.sum("_a").alias("archive_rows"),
        F.sum(F.greatest(F.col("_s") - F.col("_a"), F.lit(0))).alias("only_in_store"),
        F.sum(F.greatest(F.col("_a") - F.col("_s"), F.lit(0))).alias("only_in_archive"),
    )
    status = (
        F.when((F.col("store_rows") == 0) & (F.col("archive_rows") == 0), "missing_in_both")
        .when(F.col("archive_rows") == 0, "missing_in_archive")
        .when(F.col("store_rows") == 0, "missing_in_store")
        .when(F.col("only_in_store") + F.col("only_in_archive") > 0, "drifted")
        .otherwise("ok")
    )
    return months.join(counts, MONTH_KEY, "left").fillna(0, counts.columns[4:]).withColumn("status", status)
