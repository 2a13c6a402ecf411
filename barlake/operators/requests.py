"""Bar requests: validation, vendor windows and request planning.

A request asks the outside fetcher for one series' bars. Dates are ``YYYY-MM-DD`` texts; an empty
text counts as absent. A specific date replaces the start and drops the end (the vendor then sends
everything from that day on).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import is_valid_date, parse_date, present
from barlake.operators.assets import ordered_ranks
from barlake.schemas import FINISHED_STATUSES, MONTH_KEY, SERIES

# Error texts of request validation, in the order the checks run.
TICKER_REQUIRED = "Ticker symbol is required"
BAD_DATE = "Invalid date format: %s. Use YYYY-MM-DD format"
START_AFTER_END = "Start date must be before or equal to end date"

# First day of a full-history backfill.
BACKFILL_START = "2012-01-01"
DAYS_PER_MONTH = 30


def _bad_date(c: Column) -> Column:
    return F.format_string(BAD_DATE, c)


def validation_error(ticker="ticker", start="start_date", end="end_date", specific="specific_date") -> Column:
    """The first failing check of a request as an error text, or NULL when it is valid."""
    t, s, e, sp = (F.col(x) if isinstance(x, str) else x for x in (ticker, start, end, specific))
    has_sp, has_s, has_e = present(sp), present(s), present(e)
    return (
        F.when(~present(t), F.lit(TICKER_REQUIRED))
        .when(has_sp & ~is_valid_date(sp), _bad_date(sp))
        .when(~has_sp & has_s & ~is_valid_date(s), _bad_date(s))
        .when(~has_sp & has_e & ~is_valid_date(e), _bad_date(e))
        .when(~has_sp & has_s & has_e & (parse_date(s) > parse_date(e)), F.lit(START_AFTER_END))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, error`` for every request; ``error`` is NULL for a valid one."""
    return requests.select("request_id", validation_error().alias("error"))


def resolve_windows(requests: DataFrame) -> DataFrame:
    """Vendor window of each valid request: ``request_id, ticker, exchange, window_start, window_end``."""
    valid = requests.where(validation_error().isNull())
    sp, s, e = F.col("specific_date"), F.col("start_date"), F.col("end_date")
    return valid.select(
        "request_id",
        "ticker",
        "exchange",
        F.when(present(sp), parse_date(sp))
        .when(present(s), parse_date(s))
        .alias("window_start"),
        F.when(~present(sp) & present(e), parse_date(e)).alias("window_end"),
    )


def date_strings(requests: DataFrame) -> DataFrame:
    """Every distinct non-NULL date text of the requests, judged: ``text, is_valid, value``."""
    texts = requests.select(
        F.explode(F.array("start_date", "end_date", "specific_date")).alias("text")
    ).where(F.col("text").isNotNull())
    return texts.distinct().select(
        "text", is_valid_date("text").alias("is_valid"), parse_date("text").alias("value")
    )


def requests_without_body(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Valid requests for which no reply has landed."""
    valid = requests.where(validation_error().isNull()).select("request_id", "ticker", "exchange")
    return valid.join(landed.select("request_id"), "request_id", "left_anti")


def requests_left_to_run(requests: DataFrame, runs: DataFrame, landed: DataFrame) -> DataFrame:
    """Requests without a finished (completed or failed) run, and whether a reply has landed."""
    finished = runs.where(F.col("status").isin(FINISHED_STATUSES)).select("request_id")
    todo = requests.join(finished, "request_id", "left_anti")
    bodies = landed.select("request_id").distinct().withColumn("has_body", F.lit(True))
    return todo.join(bodies, "request_id", "left").select(
        "request_id",
        "ticker",
        "exchange",
        F.coalesce(F.col("has_body"), F.lit(False)).alias("has_body"),
    )


def backfill_window(series: DataFrame, start: str = BACKFILL_START) -> DataFrame:
    """Full-history window: from ``start`` with an open end."""
    return series.withColumns(
        {"start_date": F.lit(start), "end_date": F.lit(None).cast("string")}
    )


def lookback_start(as_of: dt.date, months_back: int = 12) -> dt.date:
    """Start of the look-back window: ``months_back`` months of exactly 30 days."""
    return as_of - dt.timedelta(days=DAYS_PER_MONTH * months_back)


def lookback_window(series: DataFrame, as_of: dt.date, months_back: int = 12) -> DataFrame:
    """Look-back window ending on ``as_of``, as zero-padded ``YYYY-MM-DD`` strings."""
    return series.withColumns(
        {
            "start_date": F.lit(lookback_start(as_of, months_back).isoformat()),
            "end_date": F.lit(as_of.isoformat()),
        }
    )


def plan_requests(series: DataFrame, *, after: int, window: str = "backfill", as_of: dt.date | None = None, months_back: int = 12) -> DataFrame:
    """Request table for the outside fetcher, one row per row of ``series``.

    Request ids follow ``after`` in series order, so planning twice gives the same ids.
    """
    if window == "backfill":
        w = backfill_window(series)
    else:
        if as_of is None:
            raise ValueError("a look-back window needs as_of")
        w = lookback_window(series, as_of, months_back)
    w = w.withColumn("specific_date", F.lit(None).cast("string"))
    planned = w.select(*SERIES, "start_date", "end_date", "specific_date")
    ranked = ordered_ranks(planned, SERIES, "_rank")
    return ranked.select(
        (F.lit(int(after)) + F.col("_rank")).cast("bigint").alias("request_id"),
        *SERIES,
        "start_date",
        "end_date",
        "specific_date",
    )


def gap_requests(gaps: DataFrame, series: DataFrame, *, after: int) -> DataFrame:
    """One request per span of days holding missing minutes of a series in ``series``.

    ``gaps`` has one row per run of missing minutes inside a month (month key, ``gap_start``,
    ``gap_end``, ``missing_minutes``). Runs of the same month whose UTC days touch or overlap are
    merged into one day window, so a day is asked for once. The window runs per month key, which
    holds at most one run per two minutes of the month. ``start_date`` and ``end_date`` are
    ``YYYY-MM-DD`` texts; ``specific_date`` is NULL. Request ids follow ``after`` in the order of
    series, start day and folder month, so planning the same gaps twice gives the same ids.
    """
    g = gaps.join(series.select(*SERIES).distinct(), SERIES, "left_semi")
    days = g.select(
        *MONTH_KEY,
        "gap_start",
        F.to_date("gap_start").alias("_first"),
        F.to_date("gap_end").alias("_last"),
        "missing_minutes",
    )
    w = Window.partitionBy(*MONTH_KEY).orderBy("gap_start")
    opens = F.coalesce(F.col("_first") > F.date_add(F.lag("_last").over(w), 1), F.lit(True))
    spans = days.withColumn("_open", opens.cast("int")).withColumn(
        "_span", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = spans.groupBy(*MONTH_KEY, "_span").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("gaps"),
        F.sum("missing_minutes").cast("bigint").alias("missing_minutes"),
    )
    out = merged.select(
        *MONTH_KEY,
        F.date_format("_first", "yyyy-MM-dd").alias("start_date"),
        F.date_format("_last", "yyyy-MM-dd").alias("end_date"),
        F.lit(None).cast("string").alias("specific_date"),
        "gaps",
        "missing_minutes",
    )
    # A misfiled bar can open a span on a day of another month, so the folder month breaks ties.
    ranked = ordered_ranks(out, [*SERIES, "start_date", "year", "month"], "_rank")
    return ranked.select(
        (F.lit(int(after)) + F.col("_rank")).cast("bigint").alias("request_id"),
        "ticker",
        "exchange",
        "start_date",
        "end_date",
        "specific_date",
        "gaps",
        "missing_minutes",
    )


def watchlist_backfill(series: DataFrame, first_entries: DataFrame, *, after: int) -> DataFrame:
    """Full-history requests that start where the watchlist says, one per series in ``series``.

    ``first_entries`` holds the first watchlist entry of each exact ticker (``ticker,
    start_date``), as a ticker's settings are looked up by ticker alone. A valid start date is
    written zero-padded; a missing or invalid one falls back to the full-history start.
    ``start_source`` tells which was used. Request ids follow ``after`` in series order, so
    planning twice gives the same ids.
    """
    starts = first_entries.select("ticker", F.col("start_date").alias("_wanted"))
    j = series.select(*SERIES).distinct().join(starts, "ticker", "left")
    given = parse_date("_wanted")
    planned = j.select(
        *SERIES,
        F.coalesce(F.date_format(given, "yyyy-MM-dd"), F.lit(BACKFILL_START)).alias("start_date"),
        F.lit(None).cast("string").alias("end_date"),
        F.lit(None).cast("string").alias("specific_date"),
        F.when(given.isNotNull(), F.lit("watchlist")).otherwise(F.lit("default")).alias(
            "start_source"
        ),
    )
    ranked = ordered_ranks(planned, SERIES, "_rank")
    return ranked.select(
        (F.lit(int(after)) + F.col("_rank")).cast("bigint").alias("request_id"),
        *SERIES,
        "start_date",
        "end_date",
        "specific_date",
        "start_source",
    )


def covered_days(runs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Spans of days between ``first`` and ``last`` that completed runs have fetched: ``series, from_day, to_day``.

    A run fetches only days that were over when it started, so one without a start time covers nothing.
    Of the spans that begin on one day only the longest stays: a series has at most one row per day.
    """
    day_before = F.date_sub(F.to_date("started_at"), 1)
    spans = runs.where((F.col("status") == F.lit("completed")) & F.col("started_at").isNotNull()).select(
        *SERIES,
        F.greatest("start_date", F.lit(first)).alias("from_day"),
        F.when(F.col("start_date").isNotNull() & F.col("end_date").isNotNull(), F.least("end_date", day_before, F.lit(last))).alias("to_day"),
    )
    return spans.where("from_day <= to_day").groupBy(*SERIES, "from_day").agg(F.max("to_day").alias("to_day"))


def plan_uncovered(
    series: DataFrame, runs: DataFrame, *, after: int, as_of: dt.date, start: str = BACKFILL_START
) -> DataFrame:
    """Requests for the days from ``start`` to ``as_of`` that no completed run of a series has fetched.

    One request per longest stretch of such days; a series that is fully covered gets none. Request ids follow
    ``after`` in the order of series and start day, so planning twice gives the same ids.
    """
    first = dt.date.fromisoformat(start)
    wanted = series.select(*SERIES).distinct()
    # A span after the last wanted day closes the stretch that is open until then.
    end = F.lit(as_of + dt.timedelta(days=1))
    spans = covered_days(runs, first, as_of).join(wanted, SERIES, "left_semi").unionByName(
        wanted.select(*SERIES, end.alias("from_day"), end.alias("to_day"))
    )
    before = Window.partitionBy(*SERIES).orderBy("from_day").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.date_add(F.max("to_day").over(before), 1), F.lit(first))
    stretches = spans.withColumn("_open", opens).where("_open < from_day").select(
        *SERIES,
        F.date_format("_open", "yyyy-MM-dd").alias("start_date"),
        F.date_format(F.date_sub("from_day", 1), "yyyy-MM-dd").alias("end_date"),
    )
    return ordered_ranks(stretches, [*SERIES, "start_date"], "_rank").select(
        (F.lit(int(after)) + F.col("_rank")).cast("bigint").alias("request_id"),
        *SERIES,
        "start_date",
        "end_date",
        F.lit(None).cast("string").alias("specific_date"),
    )
