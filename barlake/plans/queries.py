"""Named queries over a folder of input tables.

Each query takes ``(spark, folder)``: ``folder`` holds the collection's tables as
``<name>.parquet`` (``bar_requests``, ``landed_bodies``, ``stored_bars``, ``month_progress``,
``upload_attempts``, ``collection_runs``, ``tracked_assets``, ``watchlist``, ``store_listing``,
``trade_ticks``). The clock and the job parameters are fixed here, so that a query's answer
depends on its tables only. Queries that run a writing job write into a fresh folder under the
cluster's shared folder and return what they read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.layout import is_parquet_file, month_object_key, parse_month_path
from barlake.operators import analysis
from barlake.operators import assets as assets_ops
from barlake.operators import audit
from barlake.operators import bars as bar_ops
from barlake.operators import ledger
from barlake.operators import requests as req_ops
from barlake.operators.resample import resample_bars, side_volumes
from barlake.plans import jobs
from barlake.schemas import (
    BAR_VALUES,
    MONTH_KEY,
    PROGRESS_SCHEMA,
    RUN_SCHEMA,
    STORED_BAR_COLUMNS,
)
from barlake.session import prepare, run_folder
from barlake.sources import store
from barlake.sources.tables import read_table, read_version, write_table

# The clock of every query: now, and the day it falls on.
NOW = dt.datetime(2025, 1, 15, 0, 0, 0, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2025, 1, 15)
MONTHS_BACK = 12
MONTHS_OLD = 1
MAX_ATTEMPTS = 3


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, name)


def _parsed(spark, folder) -> DataFrame:
    return bar_ops.parse_landings(_t(spark, folder, "landed_bodies"))


def _accepted(spark, folder) -> DataFrame:
    return bar_ops.accepted_bars(_parsed(spark, folder))


def _stored(spark, folder) -> DataFrame:
    return _t(spark, folder, "stored_bars").select(*STORED_BAR_COLUMNS)


def _issued_max(spark, folder) -> int:
    ids = [
        _t(spark, folder, n).select(F.max("request_id").alias("m"))
        for n in ("bar_requests", "collection_runs", "landed_bodies")
    ]
    u = ids[0].unionByName(ids[1]).unionByName(ids[2])
    m = u.agg(F.max("m")).first()[0]
    return int(m) if m is not None else 0


def _store_from_table(spark, folder, run: str, months: DataFrame) -> str:
    """Lay out the stored bars of ``months``, the only ones that the job will use, as a store."""
    root = f"{run}/store"
    jobs.import_store(spark, store.in_months(_stored(spark, folder), months), root)
    return root


def _landed_store(spark, folder, run: str) -> tuple[str, DataFrame]:
    """A store of the months that the landed replies touch, and the checkpointed parse of the replies."""
    parsed = jobs.materialize(_parsed(spark, folder))
    return _store_from_table(spark, folder, run, store.month_set(bar_ops.accepted_bars(parsed))), parsed


# ---------------------------------------------------------------- stored bars


def misfiled_stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars whose month folder is not the UTC month of their own timestamp."""
    return bar_ops.misfiled_bars(_stored(spark, folder))


def dedup_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with exact copies collapsed to one."""
    return bar_ops.dedup_exact(_stored(spark, folder))


def month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of every stored series-month against the minutes of its calendar month."""
    return audit.month_coverage(_stored(spark, folder))


def untracked_store_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series holding stored bars that were never registered."""
    return audit.untracked_series(_stored(spark, folder), _t(spark, folder, "tracked_assets"))


def stored_minute_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing minutes inside each stored month, to request the holes again."""
    return audit.minute_gaps(_stored(spark, folder))


def gap_refill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for the days holding missing minutes of active series, for the outside fetcher."""
    gaps = audit.minute_gaps(_stored(spark, folder))
    active = assets_ops.active_assets(_t(spark, folder, "tracked_assets"))
    return req_ops.gap_requests(gaps, active, after=_issued_max(spark, folder))


def month_complete_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with each month's completeness flag set from the minutes the store holds."""
    return ledger.complete_months(
        _t(spark, folder, "month_progress"), _stored(spark, folder), AS_OF, NOW
    )


def mark_complete_months(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after the incremental completeness pass over a store laid out from the table.

    Only past months not yet marked are checked; marked months keep their rows.
    """
    run = run_folder(spark, "mark-complete")
    progress = _t(spark, folder, "month_progress")
    root = _store_from_table(spark, folder, run, store.month_set(jobs.unmarked_months(progress, NOW)))
    return jobs.mark_complete_months(
        spark,
        root,
        progress,
        NOW,
        ledger_path=f"{run}/month_progress",
    )


def repair_store_months(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the store with one bar per minute, each in its own month, sorted by time."""
    root = f"{run_folder(spark, 'repair')}/store"
    jobs.repair_store(spark, _stored(spark, folder), root)
    return store.read_store(spark, root).select(*STORED_BAR_COLUMNS)


def read_stored_months(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of the ledger's months, reading only those partitions of the store.

    The ledger months without stored rows are written next to the store as ``missing_months``.
    """
    run = run_folder(spark, "read-months")
    months = store.month_set(_t(spark, folder, "month_progress"))
    root = _store_from_table(spark, folder, run, months)
    write_table(store.missing_months(spark, root, months), f"{run}/missing_months")
    return store.read_months(spark, root, months).select(*STORED_BAR_COLUMNS)


# ---------------------------------------------------------------- landed bodies


def classify_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every landed body."""
    return audit.classify_landings(_t(spark, folder, "landed_bodies"))


def flatten_body_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bars of every ok latest landing, with their position in the body."""
    return bar_ops.flatten_bars(_parsed(spark, folder)).select(
        "request_id", "pos", "ticker", "exchange", *BAR_VALUES
    )


def reject_bad_time_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Ok landings with a bar lacking a readable time; the rejected landings go to quarantine."""
    landed = _t(spark, folder, "landed_bodies")
    parsed = bar_ops.parse_landings(landed)
    rejected = audit.rejected_landings(landed, parsed).where(F.col("reason") == "bar_without_time")
    write_table(rejected, f"{run_folder(spark, 'quarantine')}/quarantine")
    return audit.untimed_requests(parsed)


def repeated_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Requests landed more than once, and whether the copies agree."""
    return audit.repeated_landings(_t(spark, folder, "landed_bodies"))


def ignored_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Ok bodies with more than one envelope, and the bars ingestion ignores in them."""
    return audit.ignored_envelopes(_t(spark, folder, "landed_bodies"))


def batch_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming bars per accepted request and month, before deduplication."""
    return ledger.batch_month_counts(_accepted(spark, folder))


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted request: bars, months and month keys."""
    return ledger.ingest_summary(ledger.batch_month_counts(_accepted(spark, folder)))


def union_bar_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and delivered bars in one table, matched by column name."""
    return bar_ops.union_bar_batches(_stored(spark, folder), _accepted(spark, folder))


def dedup_latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per series and minute over stored and delivered bars; the latest write wins."""
    u = bar_ops.union_bar_batches(_stored(spark, folder), _accepted(spark, folder))
    return bar_ops.dedup_latest(u).select(
        "ticker", "exchange", "timestamp", "request_id", "pos", *BAR_VALUES[1:]
    )


def _merged_touched(spark, folder) -> DataFrame:
    """The touched months after merging accepted deliveries into the stored rows (no write).

    The accepted bars are used twice (month list and merge), so they are checkpointed once
    instead of parsing the bodies twice.
    """
    accepted = jobs.materialize(_accepted(spark, folder))
    touched = accepted.select(*MONTH_KEY).distinct()
    stored = _stored(spark, folder).join(touched, MONTH_KEY, "left_semi")
    return bar_ops.merge_months(accepted, stored)


def overlapping_delivery_month_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per merged series-month: bars held, bars taken from the new delivery, and the last close."""
    merged = _merged_touched(spark, folder)
    return merged.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_bars"),
        F.count_if(F.col("request_id").isNotNull()).cast("bigint").alias("n_from_new"),
        bar_ops.last_by_time("close").alias("last_close"),
    )


def bar_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes where a delivery replaces stored bars, and whether the close changed."""
    return audit.bar_corrections(_stored(spark, folder), _accepted(spark, folder))


def bars_outside_window(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered bars outside the date window their request asked for."""
    windows = req_ops.resolve_windows(_t(spark, folder, "bar_requests"))
    return audit.bars_outside_window(windows, _accepted(spark, folder))


def ingest_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Requests counted by the first reason they fail ingestion."""
    landed = _t(spark, folder, "landed_bodies")
    return audit.failure_reasons(
        _t(spark, folder, "bar_requests"), landed, bar_ops.parse_landings(landed)
    )


# ---------------------------------------------------------------- analysis


def daily_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Prices, volume, return and volatility of each series per day, from the delivered bars."""
    return analysis.daily_summary(_accepted(spark, folder))


def regular_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered bars as an even series, gaps within a day filled with the last close."""
    return analysis.regular_minutes(_accepted(spark, folder))


def compare_bars_with_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered bars against bars built from raw trades, per series-month."""
    vendor = bar_ops.dedup_latest(_accepted(spark, folder))
    return analysis.compare_with_trades(vendor, resample_bars(_t(spark, folder, "trade_ticks"), "1 minute"))


def implausible_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and delivered bars with missing, non-positive or contradictory numbers."""
    return analysis.implausible_bars(union_bar_batches(spark, folder)).drop("year", "month")


# ---------------------------------------------------------------- ingest jobs


def ingest_landed_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every accepted landed body into the store; return the rewritten months."""
    run = run_folder(spark, "ingest")
    root, parsed = _landed_store(spark, folder, run)
    result = jobs.ingest(
        spark,
        root,
        _t(spark, folder, "landed_bodies"),
        NOW,
        progress=_t(spark, folder, "month_progress"),
        ledger_path=f"{run}/month_progress",
        quarantine_path=f"{run}/quarantine",
        summary_path=f"{run}/ingest_summary",
        parsed=parsed,
    )
    return jobs.touched_rows(spark, root, result.months)


def upsert_month_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the accepted bars as one typed batch into the months they touch."""
    run = run_folder(spark, "upsert")
    root, parsed = _landed_store(spark, folder, run)
    months = jobs.upsert_bars(spark, root, bar_ops.accepted_bars(parsed))
    return jobs.touched_rows(spark, root, months)


def upsert_bars_with_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Merge bars built from trades, with their volume by side, then the landed bars, which have none; return the touched months."""
    run = run_folder(spark, "upsert-extra")
    trades = resample_bars(_t(spark, folder, "trade_ticks"), "1 minute", side_volumes())
    trades = jobs.materialize(bar_ops.assign_month(trades))
    landed = bar_ops.accepted_bars(jobs.materialize(_parsed(spark, folder)))
    first, second = store.month_set(trades), store.month_set(landed)
    months = store.month_set(first.union(second))
    root = _store_from_table(spark, folder, run, months)
    columns = {"buyVolume": "double", "sellVolume": "double"}
    jobs.upsert_bars(spark, root, trades, first, incoming_wins=True, extra_columns=columns)
    jobs.upsert_bars(spark, root, landed, second)
    return store.read_months(spark, root, months).select(*STORED_BAR_COLUMNS, *columns)


def write_month_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the accepted bars into an empty store and read it back."""
    root = f"{run_folder(spark, 'write')}/store"
    jobs.write_new_months(spark, root, _accepted(spark, folder))
    return store.read_store(spark, root).select(*STORED_BAR_COLUMNS)


def upsert_month_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after an ingest replaced the rows of the months it wrote."""
    run = run_folder(spark, "progress")
    root, parsed = _landed_store(spark, folder, run)
    jobs.ingest(
        spark,
        root,
        _t(spark, folder, "landed_bodies"),
        NOW,
        progress=_t(spark, folder, "month_progress"),
        ledger_path=f"{run}/month_progress",
        parsed=parsed,
    )
    return read_version(spark, f"{run}/month_progress", PROGRESS_SCHEMA)


def ingest_ticks_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build minute bars from trades and merge them into the store; freshly built bars win."""
    run = run_folder(spark, "ticks")
    bars = jobs.materialize(bar_ops.assign_month(resample_bars(_t(spark, folder, "trade_ticks"), "1 minute")))
    months = store.month_set(bars)
    root = _store_from_table(spark, folder, run, months)
    jobs.upsert_bars(spark, root, bars, months, incoming_wins=True)
    return jobs.touched_rows(spark, root, months)


def ingest_and_archive_months(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed bodies and copy every written month to the archive at once."""
    run = run_folder(spark, "ingest-archive")
    root, parsed = _landed_store(spark, folder, run)
    result = jobs.ingest(
        spark,
        root,
        _t(spark, folder, "landed_bodies"),
        NOW,
        progress=_t(spark, folder, "month_progress"),
        ledger_path=f"{run}/month_progress",
        summary_path=f"{run}/ingest_summary",
        archive_root=f"{run}/archive",
        parsed=parsed,
    )
    written = jobs.touched_rows(spark, root, result.months).groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_written")
    )
    ledger_rows = result.progress.select(
        *MONTH_KEY, "archived", "archive_attempts", "last_attempt_at", "archive_error"
    )
    return (
        written.join(result.attempts.select(*MONTH_KEY, "success", "copied_rows"), MONTH_KEY)
        .join(ledger_rows, MONTH_KEY)
        .select(
            *MONTH_KEY,
            "rows_written",
            "success",
            "copied_rows",
            "archived",
            "archive_attempts",
            "last_attempt_at",
            "archive_error",
        )
    )


def _collect(spark, folder, window: str) -> DataFrame:
    run = run_folder(spark, window)
    root, parsed = _landed_store(spark, folder, run)
    runs_path = f"{run}/collection_runs"
    runs = _t(spark, folder, "collection_runs")
    write_table(runs, runs_path)
    result = jobs.collect(
        spark,
        root,
        _t(spark, folder, "bar_requests"),
        _t(spark, folder, "landed_bodies"),
        _t(spark, folder, "tracked_assets"),
        spark.read.schema(RUN_SCHEMA).parquet(runs_path),
        NOW,
        window=window,
        months_back=MONTHS_BACK,
        progress=_t(spark, folder, "month_progress"),
        assets_path=f"{run}/tracked_assets",
        runs_path=runs_path,
        ledger_path=f"{run}/month_progress",
        parsed=parsed,
    )
    return result.runs


def backfill_series(spark: SparkSession, folder: str) -> DataFrame:
    """Full-history collection of every requested series; one run row per request."""
    return _collect(spark, folder, "backfill")


def refresh_series(spark: SparkSession, folder: str) -> DataFrame:
    """Look-back refresh of every requested series; one run row per request."""
    return _collect(spark, folder, "refresh")


def append_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The run log after appending a row for every request it lacked."""
    runs_path = f"{run_folder(spark, 'runs')}/collection_runs"
    write_table(_t(spark, folder, "collection_runs"), runs_path)
    jobs.append_run_log(
        spark,
        runs_path,
        _t(spark, folder, "bar_requests"),
        _t(spark, folder, "landed_bodies"),
        NOW,
        MONTHS_BACK,
    )
    return spark.read.schema(RUN_SCHEMA).parquet(runs_path)


# ---------------------------------------------------------------- archive


def archive_due_months(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every pending, old-enough month to the archive once and record the outcomes."""
    run = run_folder(spark, "archive-due")
    progress, assets = _t(spark, folder, "month_progress"), _t(spark, folder, "tracked_assets")
    due = jobs.due_months(progress, assets, NOW, MONTHS_OLD, MAX_ATTEMPTS)
    root = _store_from_table(spark, folder, run, store.month_set(due))
    result = jobs.archive_pending(
        spark,
        root,
        f"{run}/archive",
        progress,
        assets,
        NOW,
        months_old=MONTHS_OLD,
        max_attempts=MAX_ATTEMPTS,
        ledger_path=f"{run}/month_progress",
    )
    if result.outcomes is None:
        return spark.createDataFrame(
            [],
            "ticker string, exchange string, year int, month int, success boolean, "
            "archived boolean, archive_attempts int, last_attempt_at timestamp, "
            "archive_error string, copied_rows bigint",
        )
    return result.outcomes


def copy_months_to_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every ledger month to the archive and log one attempt per month."""
    run = run_folder(spark, "copy")
    months = _t(spark, folder, "month_progress").select(
        *MONTH_KEY, (F.col("archive_attempts") + 1).alias("attempt_no")
    )
    root = _store_from_table(spark, folder, run, store.month_set(months))
    return jobs.copy_months(spark, root, f"{run}/archive", months, NOW)


def archive_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Every month marked archived, compared row by row with its archive copy."""
    return audit.archive_drift(
        _t(spark, folder, "month_progress"), _stored(spark, folder), _t(spark, folder, "archived_bars")
    )


def restore_lost_months(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of the months that the store had lost and the archive gave back."""
    run = run_folder(spark, "restore")
    progress = _t(spark, folder, "month_progress")
    root = _store_from_table(spark, folder, run, store.month_set(progress))
    archived = _t(spark, folder, "archived_bars")
    restored = jobs.restore_lost_months(spark, root, progress, archived, f"{run}/months_to_fetch")
    return jobs.touched_rows(spark, root, restored)


def _store_and_archive(spark, folder, run: str) -> tuple[str, str]:
    """The stored and the archived bars, each laid out as a store."""
    roots = f"{run}/store", f"{run}/archive"
    for root, name in zip(roots, ("stored_bars", "archived_bars")):
        jobs.import_store(spark, _t(spark, folder, name).select(*STORED_BAR_COLUMNS), root)
    return roots


def update_stale_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What an archive update did to each month: only those that differ from their copy are copied."""
    return jobs.update_archive(spark, *_store_and_archive(spark, folder, run_folder(spark, "update-archive")))


def rebuild_month_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger recreated from the store and the archive alone."""
    run = run_folder(spark, "rebuild")
    rebuilt = jobs.rebuild_ledger(spark, *_store_and_archive(spark, folder, run), NOW, f"{run}/month_progress")
    return rebuilt.drop("file_size_bytes")


def nightly_collection_run(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after a whole night: registry synced, replies merged, due months archived."""
    run = run_folder(spark, "nightly")
    progress, landed = _t(spark, folder, "month_progress"), _t(spark, folder, "landed_bodies")
    parsed = jobs.materialize(bar_ops.parse_landings(landed))
    touched = bar_ops.accepted_bars(parsed).select(*MONTH_KEY)
    months = store.month_set(progress.select(*MONTH_KEY).union(touched))
    final = jobs.nightly_run(
        spark,
        _store_from_table(spark, folder, run, months),
        f"{run}/archive",
        _t(spark, folder, "watchlist"),
        _t(spark, folder, "tracked_assets"),
        landed,
        progress,
        NOW,
        assets_path=f"{run}/tracked_assets",
        ledger_path=f"{run}/month_progress",
        quarantine_path=f"{run}/quarantine",
        attempts_path=f"{run}/archive_attempts",
        parsed=parsed,
    )
    return final.select(
        *MONTH_KEY, "records_count", "archived", "archive_attempts", "last_attempt_at", "copied_rows"
    )


def pending_archive_months(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger months waiting for an archive copy."""
    p = ledger.pending_archive(
        _t(spark, folder, "month_progress"), _t(spark, folder, "tracked_assets"), MAX_ATTEMPTS
    )
    return p.select(
        *MONTH_KEY, "local_file_path", "archive_key", "archive_attempts", "archive_error"
    )


def exhausted_upload_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose attempts reached the limit."""
    return ledger.exhausted_months(_t(spark, folder, "month_progress"), MAX_ATTEMPTS)


def apply_upload_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after applying the attempt log."""
    p = ledger.apply_attempts(
        _t(spark, folder, "month_progress"), _t(spark, folder, "upload_attempts")
    )
    return p.select(
        *MONTH_KEY, "archived", "archive_attempts", "last_attempt_at", "archive_error", "updated_at"
    )


def upload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's attempts judged under the limit of three."""
    return ledger.attempt_outcomes(_t(spark, folder, "upload_attempts"), MAX_ATTEMPTS)


def archive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Months archived, months failed and the failure list of the attempt log."""
    return ledger.archive_summary(_t(spark, folder, "upload_attempts"))


def archive_backlog_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: archived, pending, due, exhausted and file-less ledger months."""
    return ledger.archive_backlog(
        _t(spark, folder, "month_progress"),
        _t(spark, folder, "tracked_assets"),
        AS_OF,
        MONTHS_OLD,
        MAX_ATTEMPTS,
    )


def month_object_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Archive key and local path of every ledger month."""
    return ledger.month_object_keys(_t(spark, folder, "month_progress"))


def month_age(spark: SparkSession, folder: str) -> DataFrame:
    """Age in whole months of every ledger month."""
    return ledger.month_ages(_t(spark, folder, "month_progress"), AS_OF)


def months_older_than(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger months at least one whole month old."""
    ages = ledger.month_ages(_t(spark, folder, "month_progress"), AS_OF)
    return ages.where(F.col("age_months") >= MONTHS_OLD)


def reconcile_progress_with_store(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger months without data and stored months the ledger lacks."""
    return ledger.reconcile(_t(spark, folder, "month_progress"), _stored(spark, folder))


# ---------------------------------------------------------------- store listing


def _parquet_listing(spark, folder) -> DataFrame:
    listing = _t(spark, folder, "store_listing")
    return listing.where(is_parquet_file("path"))


def list_store_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet file of the store listing with its size."""
    return _parquet_listing(spark, folder).select("path", "length")


def parse_month_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Series and month of each positional month file."""
    parsed = _parquet_listing(spark, folder).select("path", parse_month_path("path").alias("_k"))
    return parsed.where(F.col("_k").isNotNull()).select("path", "_k.*")


def archive_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Archive copy candidates from the file listing, by age alone."""
    months = parse_month_paths(spark, folder)
    kept = ledger.older_than(months, 0, AS_OF)
    return kept.select(
        F.col("path").alias("local_path"),
        month_object_key(*MONTH_KEY).alias("archive_key"),
        *MONTH_KEY,
    )


# ---------------------------------------------------------------- requests


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The first validation failure of each request, or NULL."""
    return req_ops.validate_requests(_t(spark, folder, "bar_requests"))


def resolve_request_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor date window of each valid request."""
    return req_ops.resolve_windows(_t(spark, folder, "bar_requests"))


def check_date_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct date text of the requests, judged strictly."""
    return req_ops.date_strings(_t(spark, folder, "bar_requests"))


def requests_without_body(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests with no landed reply."""
    return req_ops.requests_without_body(
        _t(spark, folder, "bar_requests"), _t(spark, folder, "landed_bodies")
    )


def requests_left_to_run(spark: SparkSession, folder: str) -> DataFrame:
    """Requests without a finished run, and whether their reply has landed."""
    return req_ops.requests_left_to_run(
        _t(spark, folder, "bar_requests"),
        _t(spark, folder, "collection_runs"),
        _t(spark, folder, "landed_bodies"),
    )


def plan_backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Full-history requests for every active tracked series."""
    active = assets_ops.active_assets(_t(spark, folder, "tracked_assets"))
    return req_ops.plan_requests(active, after=_issued_max(spark, folder), window="backfill")


def watchlist_backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Full-history requests for every active series, starting on its watchlist start date."""
    active = assets_ops.active_assets(_t(spark, folder, "tracked_assets"))
    first = assets_ops.first_watchlist_entry(_t(spark, folder, "watchlist"))
    return req_ops.watchlist_backfill(active, first, after=_issued_max(spark, folder))


def plan_uncovered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for the days of each active series' history that no completed run has fetched."""
    active = assets_ops.active_assets(_t(spark, folder, "tracked_assets"))
    runs = _t(spark, folder, "collection_runs")
    return req_ops.plan_uncovered(active, runs, after=_issued_max(spark, folder), as_of=AS_OF)


def plan_refresh_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Look-back requests for every active tracked series."""
    active = assets_ops.active_assets(_t(spark, folder, "tracked_assets"))
    return req_ops.plan_requests(
        active,
        after=_issued_max(spark, folder),
        window="refresh",
        as_of=AS_OF,
        months_back=MONTHS_BACK,
    )


# ---------------------------------------------------------------- assets


def active_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Series currently monitored."""
    return assets_ops.active_assets(_t(spark, folder, "tracked_assets"))


def series_due_for_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Active series, their last completed run and whether their fetch frequency calls for a refresh."""
    return assets_ops.refresh_due(
        _t(spark, folder, "tracked_assets"), _t(spark, folder, "collection_runs"), NOW
    )


def list_assets_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered series with its rank in series order."""
    return assets_ops.list_assets(_t(spark, folder, "tracked_assets"))


def register_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The registry after adding every requested series it lacks."""
    wanted = _t(spark, folder, "bar_requests").where(F.col("ticker").isNotNull())
    return assets_ops.register_assets(_t(spark, folder, "tracked_assets"), wanted, NOW)


def set_assets_active(spark: SparkSession, folder: str) -> DataFrame:
    """The registry after reactivating the watchlist's series."""
    return assets_ops.set_assets_active(
        _t(spark, folder, "tracked_assets"), _t(spark, folder, "watchlist"), True, NOW
    )


def sync_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the registry with the watchlist; the new registry is written alongside."""
    actions, _ = jobs.sync_watchlist(
        spark,
        _t(spark, folder, "tracked_assets"),
        _t(spark, folder, "watchlist"),
        NOW,
        assets_path=f"{run_folder(spark, 'sync')}/tracked_assets",
    )
    return actions


def first_watchlist_entry(spark: SparkSession, folder: str) -> DataFrame:
    """The first watchlist entry of each exact ticker."""
    return assets_ops.first_watchlist_entry(_t(spark, folder, "watchlist"))


# ---------------------------------------------------------------- trades


def resample_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute OHLCV bars from raw trades."""
    return resample_bars(_t(spark, folder, "trade_ticks"), "1 minute")


def resample_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly OHLCV bars from raw trades."""
    return resample_bars(_t(spark, folder, "trade_ticks"), "1 hour")
