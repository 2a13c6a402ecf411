"""The collection ledger: month progress, archive attempts and the run log.

``progress`` has one row per month key. An ingest replaces the row of every month it writes with a
fresh one, which resets the month's archive state (changed data needs a new archive copy).
Archive attempts are applied to the ledger in one pass per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.body import API_ERROR, INVALID_FORMAT, NO_PRICE_DATA, OK
from barlake.functions.dates import present
from barlake.functions.layout import month_age, minutes_in_month, month_local_path, month_object_key
from barlake.schemas import MONTH_KEY, PROGRESS_COLUMNS, RUN_COLUMNS, SERIES

MAX_ATTEMPTS = 3
UNKNOWN_ERROR = "Unknown error"
MISSING_MONTH = "The store holds no month at %s"

# Run-log error texts.
SAVE_SKIPPED = "API call failed, save operation skipped"
INVALID_RESPONSE = "Invalid API response format"
NO_PRICE_DATA_FOUND = "No price data found in API response"
NO_BODY = "No reply landed for this request"
UNTIMED_BAR = "Bars were not stored: one of them has no readable time"

COMPLETED = "completed"
FAILED = "failed"


def _ts(now: dt.datetime) -> Column:
    return F.lit(now).cast("timestamp")


# ---------------------------------------------------------------- ingest counts


def batch_month_counts(accepted: DataFrame) -> DataFrame:
    """Incoming bars per request and month, before deduplication: ``records``."""
    return accepted.groupBy("request_id", *MONTH_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("records")
    )


def ingest_summary(counts: DataFrame) -> DataFrame:
    """Per accepted request: bars received, months written and the sorted keys of those months."""
    key = month_object_key("ticker", "exchange", "year", "month")
    return counts.groupBy("request_id", "ticker", "exchange").agg(
        F.sum("records").cast("bigint").alias("total_records"),
        F.count(F.lit(1)).cast("bigint").alias("months_saved"),
        F.sort_array(F.collect_list(key)).alias("month_keys"),
    )


# ---------------------------------------------------------------- progress


def fresh_progress(counts: DataFrame, sizes: DataFrame | None, now: dt.datetime) -> DataFrame:
    """A new ledger row per touched month.

    ``records_count`` is the batch size of the largest request touching the month;
    ``file_size_bytes`` comes from ``sizes`` (month key, ``file_size_bytes``) when given.
    """
    latest = counts.groupBy(*MONTH_KEY).agg(
        F.max(F.struct("request_id", "records"))["records"].alias("records_count")
    )
    if sizes is not None:
        latest = latest.join(sizes, MONTH_KEY, "left")
    else:
        latest = latest.withColumn("file_size_bytes", F.lit(None).cast("bigint"))
    key = month_object_key(*MONTH_KEY)
    return latest.select(
        *MONTH_KEY,
        F.lit(now).cast("timestamp").cast("date").alias("last_date_collected"),
        F.lit(False).alias("is_month_complete"),
        F.col("records_count").cast("bigint"),
        F.col("file_size_bytes").cast("bigint"),
        month_local_path(*MONTH_KEY).alias("local_file_path"),
        key.alias("archive_key"),
        F.lit(False).alias("archived"),
        F.lit(0).cast("int").alias("archive_attempts"),
        F.lit(None).cast("timestamp").alias("last_attempt_at"),
        F.lit(None).cast("string").alias("archive_error"),
        _ts(now).alias("created_at"),
        _ts(now).alias("updated_at"),
    )


def upsert_progress(progress: DataFrame, fresh: DataFrame) -> DataFrame:
    """The ledger with every month in ``fresh`` replaced and all other rows unchanged."""
    kept = progress.select(*PROGRESS_COLUMNS).join(fresh.select(*MONTH_KEY), MONTH_KEY, "left_anti")
    return kept.unionByName(fresh.select(*PROGRESS_COLUMNS))


# ---------------------------------------------------------------- archive attempts


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Per month: distinct attempts ``n`` and the latest one (latest time, then attempt number)."""
    d = attempts.select(*MONTH_KEY, "attempt_no", "success", "error", "attempted_at").distinct()
    last = F.max(F.struct("attempted_at", "attempt_no", "success", "error"))
    return d.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n"), last.alias("_last")
    ).select(
        *MONTH_KEY,
        "n",
        F.col("_last.attempt_no").alias("attempt_no"),
        F.col("_last.success").alias("success"),
        F.col("_last.error").alias("error"),
        F.col("_last.attempted_at").alias("attempted_at"),
    )


def apply_attempts(progress: DataFrame, attempts: DataFrame) -> DataFrame:
    """The ledger after a log of attempts: counts added, flag, time and error from the latest.

    Months without attempts are unchanged; attempts of months the ledger lacks are ignored.
    """
    last = latest_attempts(attempts)
    j = progress.join(last, MONTH_KEY, "left")
    hit = F.col("n").isNotNull()
    out = {
        "archive_attempts": F.when(hit, F.col("archive_attempts") + F.col("n")).otherwise(
            F.col("archive_attempts")
        ),
        "archived": F.when(hit, F.col("success")).otherwise(F.col("archived")),
        "last_attempt_at": F.when(hit, F.col("attempted_at")).otherwise(F.col("last_attempt_at")),
        "updated_at": F.when(hit, F.col("attempted_at")).otherwise(F.col("updated_at")),
        "archive_error": F.when(hit, F.when(~F.col("success"), F.col("error"))).otherwise(
            F.col("archive_error")
        ),
    }
    cols = [out[c].cast(progress.schema[c].dataType).alias(c) if c in out else F.col(c) for c in progress.columns]
    return j.select(*cols)


def attempt_outcomes(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per month, judged under the attempt limit: first success, or exhaustion with the last error."""
    d = attempts.select(*MONTH_KEY, "attempt_no", "success", "error", "attempted_at").distinct()
    d = d.where(F.col("attempt_no") <= max_attempts)
    last = F.max(F.struct("attempt_no", "attempted_at", "error"))
    g = d.groupBy(*MONTH_KEY).agg(
        F.min(F.when(F.col("success"), F.col("attempt_no"))).cast("int").alias("first_success"),
        F.max("attempt_no").cast("int").alias("tries"),
        F.max(F.col("success").cast("int")).alias("_any_success"),
        F.max((F.col("attempt_no") == max_attempts).cast("int")).alias("_at_limit"),
        last.alias("_last"),
    )
    outcome = (
        F.when(F.col("_any_success") == 1, F.lit("archived"))
        .when(F.col("_at_limit") == 1, F.lit("exhausted"))
        .otherwise(F.lit("retry"))
    )
    return g.select(
        *MONTH_KEY,
        "first_success",
        "tries",
        outcome.alias("outcome"),
        F.when(F.col("_any_success") == 1, F.lit(None).cast("string"))
        .otherwise(F.col("_last.error"))
        .alias("last_error"),
    )


def archive_summary(attempts: DataFrame) -> DataFrame:
    """One row: months whose latest attempt succeeded, months that failed, and the failures.

    ``failures`` joins ``path: error`` entries of failed months with ``"; "`` in code-point order.
    The failure list is the report itself, so it is gathered in one row by design.
    """
    last = latest_attempts(attempts)
    entry = F.format_string(
        "%s: %s",
        month_local_path(*MONTH_KEY),
        F.coalesce(F.col("error"), F.lit(UNKNOWN_ERROR)),
    )
    return last.agg(
        F.count_if(F.col("success")).cast("bigint").alias("archived"),
        F.count_if(~F.col("success")).cast("bigint").alias("failed"),
        F.array_join(
            F.sort_array(F.collect_list(F.when(~F.col("success"), entry))), "; "
        ).alias("failures"),
    ).select(
        F.coalesce("archived", F.lit(0)).cast("bigint").alias("archived"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("failures", F.lit("")).alias("failures"),
    )


# ---------------------------------------------------------------- archive planning


def _not_archived() -> Column:
    return F.coalesce(F.col("archived"), F.lit(False)) == F.lit(False)


def is_pending(max_attempts: int = MAX_ATTEMPTS) -> Column:
    """Ledger condition of a month waiting for a copy (the registry check comes separately)."""
    return (
        _not_archived()
        & (F.col("archive_attempts") < max_attempts)
        & F.col("local_file_path").isNotNull()
    )


def is_exhausted(max_attempts: int = MAX_ATTEMPTS) -> Column:
    """A month that will not be retried until ingested again."""
    return (
        _not_archived()
        & (F.col("archive_attempts") >= max_attempts)
        & F.col("local_file_path").isNotNull()
    )


def pending_archive(progress: DataFrame, assets: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Ledger months waiting for a copy, of active registered series only."""
    active = assets.where(F.col("is_active") == F.lit(True)).select(*SERIES).distinct()
    return progress.where(is_pending(max_attempts)).join(active, SERIES, "left_semi")


def exhausted_months(progress: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    return progress.where(is_exhausted(max_attempts)).select(
        *MONTH_KEY, "archive_attempts", "last_attempt_at", "archive_error"
    )


def month_ages(progress: DataFrame, as_of: dt.date) -> DataFrame:
    return progress.select(*MONTH_KEY, month_age("year", "month", as_of).alias("age_months"))


def older_than(df: DataFrame, months_old: int, as_of: dt.date) -> DataFrame:
    """Rows whose month is at least ``months_old`` whole months before ``as_of``."""
    return df.where(month_age("year", "month", as_of) >= months_old)


def month_object_keys(progress: DataFrame) -> DataFrame:
    return progress.select(
        *MONTH_KEY,
        month_object_key(*MONTH_KEY).alias("object_key"),
        month_local_path(*MONTH_KEY).alias("local_path"),
    )


def archive_backlog(
    progress: DataFrame,
    assets: DataFrame,
    as_of: dt.date,
    months_old: int = 1,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Per series with ledger months: archived, pending, due, exhausted and file-less counts."""
    active = (
        assets.where(F.col("is_active") == F.lit(True))
        .select(*SERIES)
        .distinct()
        .withColumn("tracked_active", F.lit(True))
    )
    j = progress.join(active, SERIES, "left").withColumn(
        "tracked_active", F.coalesce(F.col("tracked_active"), F.lit(False))
    )
    pending = is_pending(max_attempts) & F.col("tracked_active")
    due = pending & (month_age("year", "month", as_of) >= months_old)
    return j.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.count_if(F.col("archived") == F.lit(True)).cast("bigint").alias("archived"),
        F.count_if(pending).cast("bigint").alias("pending"),
        F.count_if(due).cast("bigint").alias("due"),
        F.count_if(is_exhausted(max_attempts)).cast("bigint").alias("exhausted"),
        F.count_if(F.col("local_file_path").isNull()).cast("bigint").alias("no_file"),
        F.max(F.col("tracked_active")).alias("tracked_active"),
    )


def reconcile(progress: DataFrame, stored: DataFrame) -> DataFrame:
    """Month-by-month comparison of the ledger with the store's folders."""
    s = stored.groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("_rows"))
    p = progress.select(*MONTH_KEY, "records_count").withColumn("_in_ledger", F.lit(True))
    j = p.join(s, MONTH_KEY, "full_outer")
    in_ledger = F.col("_in_ledger").isNotNull()
    in_store = F.col("_rows").isNotNull()
    return j.select(
        *MONTH_KEY,
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("stored_rows"),
        F.col("records_count").cast("bigint"),
        F.when(in_ledger & in_store, F.lit("ok"))
        .when(in_ledger, F.lit("missing_in_store"))
        .otherwise(F.lit("missing_in_ledger"))
        .alias("status"),
    )


def rebuild_progress(stored: DataFrame, archived: DataFrame, sizes: DataFrame, now: dt.datetime) -> DataFrame:
    """A new ledger from what the store and the archive hold, for when the old one is lost.

    ``stored`` and ``archived`` are month digests (:func:`barlake.sources.store.month_digests`), ``sizes`` the file
    sizes of the stored months. A month counts as archived when its copy equals the stored rows or is all that is
    left, so missing and outdated copies are made again. The last collection is taken to be the day of the last bar.
    """
    sides = [d.select(*MONTH_KEY, F.struct("rows", "digest", "last_bar").alias(n)) for d, n in ((stored, "_s"), (archived, "_a"))]
    both = sides[0].join(sides[1], MONTH_KEY, "full_outer").join(sizes, MONTH_KEY, "left")
    in_store = F.col("_s").isNotNull()
    cols = {
        "last_date_collected": F.to_date(F.coalesce("_s.last_bar", "_a.last_bar")),
        "is_month_complete": F.lit(False),
        "records_count": F.coalesce("_s.rows", "_a.rows"),
        "file_size_bytes": F.col("file_size_bytes"),
        "local_file_path": F.when(in_store, month_local_path(*MONTH_KEY)),
        "archive_key": month_object_key(*MONTH_KEY),
        "archived": ~in_store | F.coalesce(F.col("_s.digest") == F.col("_a.digest"), F.lit(False)),
        "archive_attempts": F.lit(0),
        "last_attempt_at": F.lit(None).cast("timestamp"),
        "archive_error": F.lit(None).cast("string"),
        "created_at": _ts(now),
        "updated_at": _ts(now),
    }
    return both.select(*MONTH_KEY, *[c.alias(name) for name, c in cols.items()])


def stored_minutes(stored: DataFrame) -> DataFrame:
    """Distinct stored minutes per folder month, counting only bars that fall in that month.

    A bar filed under the wrong month does not count for it, so it cannot make a month look
    complete. ``(month key, minute)`` pairs are made distinct map-side before the shuffle.
    """
    minute = F.date_trunc("minute", "timestamp")
    own = (F.year("timestamp") == F.col("year")) & (F.month("timestamp") == F.col("month"))
    pairs = stored.where(own).select(*MONTH_KEY, minute.alias("minute")).distinct()
    return pairs.groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("stored_minutes"))


def complete_months(
    progress: DataFrame, stored: DataFrame, as_of: dt.date, now: dt.datetime
) -> DataFrame:
    """The ledger with ``is_month_complete`` taken from the store, plus ``stored_minutes``.

    A month is complete when it lies before the month of ``as_of`` and the store holds a bar for
    every minute of it. Rows whose flag changes get ``updated_at = now``; all other columns are
    kept. Both sides are one row per month key before the join.
    """
    counts = stored_minutes(stored)
    j = progress.select(*PROGRESS_COLUMNS).join(counts, MONTH_KEY, "left")
    minutes = F.coalesce(F.col("stored_minutes"), F.lit(0)).cast("bigint")
    complete = (month_age("year", "month", as_of) >= 1) & (
        minutes == minutes_in_month("year", "month")
    )
    complete = F.coalesce(complete, F.lit(False))
    changed = complete != F.coalesce(F.col("is_month_complete"), F.lit(False))
    cols = {
        "is_month_complete": complete,
        "updated_at": F.when(changed, _ts(now)).otherwise(F.col("updated_at")),
    }
    return j.select(
        *[cols.get(c, F.col(c)).alias(c) for c in PROGRESS_COLUMNS],
        minutes.alias("stored_minutes"),
    )


# ---------------------------------------------------------------- run log


def run_outcomes(requests: DataFrame, parsed: DataFrame) -> DataFrame:
    """Status, bar count and error of every request, from its latest landing.

    ``requests`` has ``request_id, ticker, exchange``; ``parsed`` comes from
    :func:`barlake.operators.bars.parse_landings`.
    """
    p = parsed.select(
        "request_id",
        F.col("class").alias("_class"),
        F.col("n_bars").alias("_n_bars"),
        F.col("n_untimed").alias("_n_untimed"),
        F.lit(True).alias("_has_body"),
    )
    j = requests.join(p, "request_id", "left")
    good_ticker = present("ticker")
    has_body = F.coalesce(F.col("_has_body"), F.lit(False))
    completed = (
        good_ticker & has_body & (F.col("_class") == OK) & (F.coalesce(F.col("_n_untimed"), F.lit(1)) == 0)
    )
    error = (
        F.when(completed, F.lit(None).cast("string"))
        .when(~good_ticker, F.lit(SAVE_SKIPPED))
        .when(~has_body, F.lit(NO_BODY))
        .when(F.col("_class") == API_ERROR, F.lit(SAVE_SKIPPED))
        .when(F.col("_class") == INVALID_FORMAT, F.lit(INVALID_RESPONSE))
        .when(F.col("_class") == NO_PRICE_DATA, F.lit(NO_PRICE_DATA_FOUND))
        .otherwise(F.lit(UNTIMED_BAR))
    )
    return j.select(
        "request_id",
        "ticker",
        "exchange",
        F.when(completed, F.lit(COMPLETED)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(completed, F.col("_n_bars")).otherwise(F.lit(0)).cast("bigint").alias("records_fetched"),
        error.alias("error_message"),
    )


def run_rows(outcomes: DataFrame, start: dt.date, end: dt.date, now: dt.datetime) -> DataFrame:
    """Run-log rows with the given window; started, completed and created at ``now``."""
    return outcomes.select(
        "request_id",
        "ticker",
        "exchange",
        F.lit(start).cast("date").alias("start_date"),
        F.lit(end).cast("date").alias("end_date"),
        "status",
        "records_fetched",
        "error_message",
        _ts(now).alias("started_at"),
        _ts(now).alias("completed_at"),
        _ts(now).alias("created_at"),
    ).select(*RUN_COLUMNS)


def unlogged(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows for requests the run log does not hold yet, so no request is logged twice."""
    return rows.join(runs.select("request_id"), "request_id", "left_anti")
