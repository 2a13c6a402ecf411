"""Jobs: the operators wired together with the reads and writes of the store and control tables.

Each job takes its inputs as DataFrames, its clock as an argument, and the paths it writes. Bars are
written before the ledger; a job stopped half-way is recovered by running it again, since every
write replaces whole months or adds a whole version of a control table, and the run log is appended
only for unlogged requests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.layout import month_age, month_local_path
from barlake.operators import assets as assets_ops
from barlake.operators import audit
from barlake.operators import bars as bar_ops
from barlake.operators import ledger, registry_history
from barlake.operators import requests as req_ops
from barlake.schemas import (
    ASSET_SCHEMA,
    DIGEST_SCHEMA,
    HISTORY_SCHEMA,
    MONTH_KEY,
    PROGRESS_SCHEMA,
    RUN_SCHEMA,
    SERIES,
    STORED_BAR_COLUMNS,
)
from barlake.session import prepare, shared_folder
from barlake.sources import store
from barlake.sources.positional import FILES_AT_ONCE, read_positional_store
from barlake.sources.tables import read_version, write_changes, write_table, write_version


class EmptyBatchError(ValueError):
    """Raised when a write is asked to store a batch without bars."""


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder (survives executor loss)."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- store writes


def import_store(spark: SparkSession, bars: DataFrame, root: str) -> None:
    """Lay a flat table of stored bars (month key plus values) out as a store, folder by folder."""
    prepare(spark)
    store.write_months(bars, root)


def import_positional_store(spark: SparkSession, old_root: str, root: str) -> DataFrame:
    """Move the files of an older layout into the store at ``root``; return one row per imported month.

    Every bar goes to the UTC month of its time, and of several rows for one minute one stays whole, always the same.
    The old files stay as they are. Importing them again writes the same months. The report counts the ``bars`` of a month,
    the ``rows_read`` and ``source_files`` that held them, and gives its ``first_bar`` and ``last_bar``.
    """
    prepare(spark)
    at_once = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(at_once)
    spark.conf.set(at_once, str(FILES_AT_ONCE))
    try:
        rows = materialize(bar_ops.assign_month(read_positional_store(spark, old_root)))
    finally:
        spark.conf.set(at_once, before)
    store.write_months(bar_ops.merge_months(rows.drop("source_file"), store.empty_store(spark)), root, presorted=True)
    return rows.groupBy(*MONTH_KEY).agg(
        F.count_distinct("timestamp").alias("bars"),
        F.count("*").alias("rows_read"),
        F.count_distinct("source_file").alias("source_files"),
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
    )


def upsert_bars(
    spark: SparkSession,
    root: str,
    bars: DataFrame,
    months: DataFrame | None = None,
    *,
    incoming_wins: bool = False,
    extra_columns: dict[str, str] | None = None,
) -> DataFrame:
    """Merge month-assigned bars into the months they touch; return the touched month keys.

    Of the touched months, those in the store are read (by partition pruning) and rewritten (dynamic
    partition overwrite), and the others are added; every other month keeps its files. Merging the same batch again changes
    nothing. By default the latest provenance wins; with ``incoming_wins`` every incoming bar
    replaces the stored bars of its minute (for bars rebuilt from complete inputs, such as trades).
    ``extra_columns`` names further columns of ``bars`` that the store keeps from now on, with their types.
    """
    prepare(spark)
    if extra_columns:
        store.declare_columns(spark, root, extra_columns)
    months = months if months is not None else store.month_set(bars)
    if months.isEmpty():
        raise EmptyBatchError("No data to save")
    held = store.held_months(spark, root)
    added = store.month_set(months.join(held, MONTH_KEY, "left_anti"))
    kept = store.month_set(months.join(held, MONTH_KEY, "left_semi"))
    if not kept.isEmpty():
        stored = store.read_months(spark, root, kept)
        changes = bars.join(added, MONTH_KEY, "left_anti")
        store.write_months(bar_ops.merge_months(changes, stored, incoming_wins=incoming_wins), root, presorted=True)
    if not added.isEmpty():
        first = bar_ops.merge_months(bars.join(added, MONTH_KEY, "left_semi"), store.empty_store(spark), incoming_wins=incoming_wins)
        store.write_months(first, root, presorted=True, new=True)
    return months


def write_new_months(spark: SparkSession, root: str, bars: DataFrame) -> None:
    """Write bars into an empty store, one row per bar key (latest write wins), sorted by time."""
    prepare(spark)
    if bars.isEmpty():
        raise EmptyBatchError("No data to save")
    placed = bar_ops.assign_month(bars.drop("year", "month"))
    store.write_months(bar_ops.merge_months(placed, store.empty_store(spark)), root, presorted=True)


def repair_store(spark: SparkSession, stored: DataFrame, root: str) -> None:
    """Write a repaired copy of a store to a new root.

    Every bar moves to the month of its own timestamp, keys with several rows keep one whole row
    (chosen deterministically, so a second repair changes nothing), and months left without rows
    disappear because the new root is written from scratch.
    """
    prepare(spark)
    fixed = bar_ops.assign_month(stored.drop("year", "month"))
    store.write_months(bar_ops.merge_months(fixed, store.empty_store(spark)), root, presorted=True)


# ---------------------------------------------------------------- ingest


@dataclass
class IngestResult:
    """What an ingest wrote: touched months, and the tables it produced (read back lazily)."""

    months: DataFrame
    counts: DataFrame
    summary: DataFrame
    progress: DataFrame | None
    rejected: DataFrame
    attempts: DataFrame | None = None
    extra: dict = field(default_factory=dict)


def ingest(
    spark: SparkSession,
    root: str,
    landed: DataFrame,
    now: dt.datetime,
    *,
    progress: DataFrame | None = None,
    ledger_path: str | None = None,
    quarantine_path: str | None = None,
    summary_path: str | None = None,
    archive_root: str | None = None,
    parsed: DataFrame | None = None,
) -> IngestResult:
    """Parse landed replies, accept or reject each request whole, and merge accepted bars.

    Only the latest landing of a request counts. Rejected requests go to ``quarantine_path`` with
    their reason and never stop the job. The touched months are rewritten, then the ledger gets a
    fresh row per touched month. With ``archive_root`` every touched month is also copied to the
    archive at once and the copy is recorded on its fresh ledger row; a failed copy does not fail
    the ingest. A caller that has already parsed ``landed`` passes the checkpointed parse as ``parsed``.
    Without ``progress`` the ledger at ``ledger_path`` is kept, and only the rows of touched months are written.
    """
    prepare(spark)
    # The replies are parsed once; the accepted bars are exploded from the checkpointed parse.
    parsed = parsed if parsed is not None else materialize(bar_ops.parse_landings(landed))
    accepted = bar_ops.accepted_bars(parsed)
    counts = materialize(ledger.batch_month_counts(accepted))
    touched = store.month_set(counts)

    if quarantine_path:
        write_table(audit.rejected_landings(landed, parsed), quarantine_path, mode="append")

    summary = ledger.ingest_summary(counts)
    new_progress = None
    attempts = None
    if not touched.isEmpty():
        upsert_bars(spark, root, accepted, touched)
        sizes = store.month_file_sizes(spark, root, touched)
        fresh = ledger.fresh_progress(counts, sizes, now)
        if archive_root:
            months = fresh.select(*MONTH_KEY, F.lit(1).alias("attempt_no"))
            attempts = copy_months(spark, root, archive_root, months, now)
            fresh = ledger.apply_attempts(fresh, attempts)
            failed = counts.select("request_id", *MONTH_KEY).join(
                attempts.where(~F.col("success")).select(*MONTH_KEY), MONTH_KEY, "left_semi"
            )
            failed_per_request = failed.groupBy("request_id").agg(
                F.count(F.lit(1)).cast("bigint").alias("failed_copies")
            )
            summary = summary.join(failed_per_request, "request_id", "left").withColumn(
                "failed_copies", F.coalesce(F.col("failed_copies"), F.lit(0)).cast("bigint")
            )
        new_progress = fresh if progress is None else ledger.upsert_progress(progress, fresh)
        if ledger_path:
            if progress is None:
                write_changes(fresh, ledger_path, MONTH_KEY)
            else:
                write_version(new_progress, ledger_path)
            new_progress = read_version(spark, ledger_path, PROGRESS_SCHEMA, MONTH_KEY)
    if summary_path:
        write_table(summary, summary_path, mode="append")
    return IngestResult(
        months=touched,
        counts=counts,
        summary=summary,
        progress=new_progress,
        rejected=audit.rejected_landings(landed, parsed),
        attempts=attempts,
        extra={"parsed": parsed, "accepted": accepted},
    )


def touched_rows(spark: SparkSession, root: str, months: DataFrame) -> DataFrame:
    """All stored rows of the given months, in the user-facing bar columns."""
    return store.read_months(spark, root, months).select(*STORED_BAR_COLUMNS)


def unmarked_months(progress: DataFrame, now: dt.datetime) -> DataFrame:
    """Ledger rows of past months not yet marked as complete."""
    today = now.date() if now.tzinfo is None else now.astimezone(dt.timezone.utc).date()
    open_months = ~F.coalesce(F.col("is_month_complete"), F.lit(False))
    return progress.where(open_months & (month_age("year", "month", today) >= 1))


def mark_complete_months(
    spark: SparkSession,
    root: str,
    progress: DataFrame,
    now: dt.datetime,
    *,
    ledger_path: str | None = None,
) -> DataFrame:
    """Set ``is_month_complete`` on ledger rows of past months the store now holds in full.

    Only past months not yet marked are read, with the store's partition pruning; a marked month
    is never read again until an ingest rewrites it (which resets its flag). Returns the ledger.
    """
    prepare(spark)
    today = now.date() if now.tzinfo is None else now.astimezone(dt.timezone.utc).date()
    unmarked = unmarked_months(progress, now)
    months = store.month_set(unmarked)
    if months.isEmpty():
        return progress
    stored = store.read_months(spark, root, months)
    checked = ledger.complete_months(unmarked, stored, today, now).drop("stored_minutes")
    new_progress = ledger.upsert_progress(progress, checked)
    if ledger_path:
        write_version(new_progress, ledger_path)
        new_progress = read_version(spark, ledger_path, PROGRESS_SCHEMA, MONTH_KEY)
    return new_progress


# ---------------------------------------------------------------- archive


def copy_months(
    spark: SparkSession, root: str, archive_root: str, months: DataFrame, now: dt.datetime
) -> DataFrame:
    """Copy months from the store to the archive root and log one attempt per month.

    ``months`` has the month key and ``attempt_no``. The copy of a month replaces any earlier copy
    (dynamic partition overwrite). A month counts as copied when the store holds rows of it and
    the archive then holds the same number; a month without stored rows is a failed attempt. When the
    archive cannot be written, every month is logged as a failed attempt and the job goes on.
    """
    prepare(spark)
    wanted = store.month_set(months)
    src = store.read_months(spark, root, wanted)
    failure = None
    try:
        store.declare_columns(spark, archive_root, store.extra_columns(spark, root))
        store.write_months(src, archive_root)
    except Exception as e:  # any storage fault; its first line goes to the attempt log
        failure = f"Archive could not be written: {str(e).strip().splitlines()[0][:300] if str(e).strip() else type(e).__name__}"
    src_n = src.groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).alias("_src"))
    copied = store.empty_store(spark) if failure else store.read_months(spark, archive_root, wanted)
    dst_n = copied.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("_dst")
    )
    j = months.join(src_n, MONTH_KEY, "left").join(dst_n, MONTH_KEY, "left")
    success = F.coalesce((F.col("_src") > 0) & (F.col("_dst") == F.col("_src")), F.lit(False))
    error = (
        F.when(success, F.lit(None).cast("string"))
        .when(
            F.col("_src").isNull(),
            F.format_string(ledger.MISSING_MONTH, month_local_path(*MONTH_KEY)),
        )
        .when(F.lit(failure is not None), F.lit(failure))
        .otherwise(
            F.format_string(
                "Archive copy holds %d rows, store holds %d",
                F.coalesce(F.col("_dst"), F.lit(0)),
                F.col("_src"),
            )
        )
    )
    return j.select(
        *MONTH_KEY,
        F.col("attempt_no").cast("int"),
        success.alias("success"),
        F.when(success, F.col("_dst")).otherwise(F.lit(0)).cast("bigint").alias("copied_rows"),
        error.alias("error"),
        F.lit(now).cast("timestamp").alias("attempted_at"),
    )


@dataclass
class ArchiveResult:
    archived: int
    failures: str
    outcomes: DataFrame | None
    progress: DataFrame | None


def due_months(
    progress: DataFrame, assets: DataFrame, now: dt.datetime, months_old: int, max_attempts: int
) -> DataFrame:
    """Ledger rows of the pending months that are old enough to archive."""
    return ledger.older_than(ledger.pending_archive(progress, assets, max_attempts), months_old, now.date())


def archive_pending(
    spark: SparkSession,
    root: str,
    archive_root: str,
    progress: DataFrame,
    assets: DataFrame,
    now: dt.datetime,
    *,
    months_old: int = 1,
    max_attempts: int = ledger.MAX_ATTEMPTS,
    ledger_path: str | None = None,
) -> ArchiveResult:
    """Copy every pending, old-enough month once and record each outcome in the ledger.

    When nothing is due the job reports 0 and writes nothing.
    """
    prepare(spark)
    due = materialize(due_months(progress, assets, now, months_old, max_attempts))
    if due.isEmpty():
        return ArchiveResult(0, "", None, None)
    months = due.select(*MONTH_KEY, (F.col("archive_attempts") + 1).alias("attempt_no"))
    attempts = materialize(copy_months(spark, root, archive_root, months, now))
    new_progress = ledger.apply_attempts(progress, attempts)
    if ledger_path:
        write_version(new_progress, ledger_path)
        new_progress = read_version(spark, ledger_path, PROGRESS_SCHEMA, MONTH_KEY)
    report = ledger.archive_summary(attempts).first()
    outcomes = (
        attempts.join(
            new_progress.select(
                *MONTH_KEY, "archived", "archive_attempts", "last_attempt_at", "archive_error"
            ),
            MONTH_KEY,
        )
        .select(
            *MONTH_KEY,
            "success",
            "archived",
            "archive_attempts",
            "last_attempt_at",
            "archive_error",
            "copied_rows",
        )
    )
    return ArchiveResult(int(report["archived"]), report["failures"], outcomes, new_progress)


def update_archive(spark: SparkSession, root: str, archive_root: str) -> DataFrame:
    """Copy exactly the stored months whose content differs from their archive copy; return one row per month.

    ``action`` is ``copied`` (the archive lacked the month), ``replaced`` (its copy differed), ``unchanged`` or
    ``archive_only``; months that only the archive holds stay there. The row counts are those before the run.
    A digest of both sides is kept next to the archive with the stamp of the files it was taken from: a later run
    reads only months written since. The digests are saved last, so a stopped run compares its months again.
    """
    prepare(spark)
    store.declare_columns(spark, archive_root, store.extra_columns(spark, root))
    extra = store.extra_columns(spark, archive_root)
    path = f"{archive_root}/_digests"

    def stamps(of: str, name: str) -> DataFrame:
        return store.month_stamps(spark, of).withColumnRenamed("stamp", name)

    def digests(of: str, months: DataFrame, side: str) -> DataFrame:
        found = store.month_digests(store.read_months(spark, of, months), extra)
        return found.select(*MONTH_KEY, F.col("rows").alias(f"{side}_rows"), F.col("digest").alias(f"{side}_digest"))

    known = read_version(spark, path, DIGEST_SCHEMA)
    current = stamps(root, "_store").join(stamps(archive_root, "_archive"), MONTH_KEY, "full_outer")
    same = F.col("_store").eqNullSafe(F.col("store_stamp")) & F.col("_archive").eqNullSafe(F.col("archive_stamp"))
    current = materialize(
        current.join(known, MONTH_KEY, "left").withColumn("_same", same & F.col("store_rows").isNotNull())
    )
    settled = current.where("_same").select(*known.columns)
    written = store.month_set(current.where("not _same"))
    compared = digests(root, written, "store").join(digests(archive_root, written, "archive"), MONTH_KEY, "full_outer")
    compared = compared.fillna(0, ["store_rows", "archive_rows"]).join(
        current.select(*MONTH_KEY, F.col("_store").alias("store_stamp"), F.col("_archive").alias("archive_stamp")), MONTH_KEY
    )
    before = materialize(settled.unionByName(compared))
    differs = (F.col("store_rows") > 0) & ~F.col("store_digest").eqNullSafe(F.col("archive_digest"))
    stale = store.month_set(before.where(differs))
    after = before
    if not stale.isEmpty():
        store.write_months(store.read_months(spark, root, stale), archive_root)
        copies = digests(archive_root, stale, "archive").join(stamps(archive_root, "archive_stamp"), MONTH_KEY)
        replaced = before.drop("archive_rows", "archive_digest", "archive_stamp").join(copies, MONTH_KEY)
        after = before.join(stale, MONTH_KEY, "left_anti").unionByName(replaced)
    if not written.isEmpty() or not stale.isEmpty():
        write_version(after.select(*known.columns), path)
    action = (
        F.when(F.col("store_rows") == 0, "archive_only")
        .when(~differs, "unchanged")
        .when(F.col("archive_rows") == 0, "copied")
        .otherwise("replaced")
    )
    return before.select(
        *MONTH_KEY,
        "store_rows",
        "archive_rows",
        action.alias("action"),
        F.when(differs, F.col("store_rows")).otherwise(F.lit(0)).alias("rows_copied"),
    )


def rebuild_ledger(spark: SparkSession, root: str, archive_root: str, now: dt.datetime, ledger_path: str) -> DataFrame:
    """Write a new ledger from what the store and the archive hold, without the old one, and return it."""
    prepare(spark)
    extra = store.extra_columns(spark, root) | store.extra_columns(spark, archive_root)
    stored, archived = (store.month_digests(store.read_store(spark, r), extra) for r in (root, archive_root))
    sizes = store.month_file_sizes(spark, root, store.month_set(store.month_stamps(spark, root)))
    write_version(ledger.rebuild_progress(stored, archived, sizes, now), ledger_path)
    return read_version(spark, ledger_path, PROGRESS_SCHEMA, MONTH_KEY)


def restore_lost_months(
    spark: SparkSession, root: str, progress: DataFrame, archived: DataFrame, report_path: str
) -> DataFrame:
    """Copy ledger months without any stored row back from the archive, unchanged; return their keys.

    ``archived`` holds the archive's rows. Lost months that it lacks go to ``report_path``, to be fetched
    again. Months that still have stored rows are left alone, so a second run restores nothing.
    """
    prepare(spark)
    lost = store.month_set(store.missing_months(spark, root, store.month_set(progress)))
    copies = store.in_months(archived, lost)
    restored = store.month_set(copies)
    write_table(lost.join(restored, MONTH_KEY, "left_anti"), report_path)
    store.write_months(copies, root)
    return restored


# ---------------------------------------------------------------- collection runs


@dataclass
class CollectResult:
    runs: DataFrame
    assets: DataFrame
    ingest: IngestResult | None


def collect(
    spark: SparkSession,
    root: str,
    requests: DataFrame,
    landed: DataFrame,
    assets: DataFrame,
    runs: DataFrame | None,
    now: dt.datetime,
    *,
    window: str = "backfill",
    months_back: int = 12,
    progress: DataFrame | None = None,
    assets_path: str | None = None,
    runs_path: str | None = None,
    ledger_path: str | None = None,
    parsed: DataFrame | None = None,
) -> CollectResult:
    """Backfill or refresh a batch of requests against their landed replies.

    Registers every requested series (an inactive one stays inactive), ingests the replies of the
    requests that complete, and appends one run-log row per request not yet logged, so a rerun
    after a stop logs each request once. ``parsed`` is the checkpointed parse of ``landed``, if the
    caller has one. The window recorded is the full history from 2012-01-01
    (``backfill``) or ``months_back`` months of 30 days (``refresh``), both ending today.
    """
    prepare(spark)
    today = now.date() if now.tzinfo is None else now.astimezone(dt.timezone.utc).date()
    if window == "backfill":
        start = dt.date.fromisoformat(req_ops.BACKFILL_START)
    else:
        start = req_ops.lookback_start(today, months_back)

    wanted = requests.where(F.col("ticker").isNotNull()).select(*SERIES)
    new_assets = assets_ops.register_assets(assets, wanted, now)
    if assets_path:
        write_version(new_assets, assets_path)

    ids = requests.select("request_id")
    landed_ids = landed.join(ids, "request_id", "left_semi")
    if parsed is None:
        parsed = materialize(bar_ops.parse_landings(landed_ids))
    parsed = parsed.join(ids, "request_id", "left_semi")
    outcomes = materialize(ledger.run_outcomes(requests.select("request_id", *SERIES), parsed))
    done = outcomes.where(F.col("status") == ledger.COMPLETED).select("request_id")
    to_ingest = landed_ids.join(done, "request_id", "left_semi")

    result = None
    if not done.isEmpty():
        result = ingest(
            spark,
            root,
            to_ingest,
            now,
            progress=progress,
            ledger_path=ledger_path,
            parsed=parsed.join(done, "request_id", "left_semi"),
        )
    rows = ledger.run_rows(outcomes, start, today, now)
    if runs_path:
        base = runs if runs is not None else spark.createDataFrame([], RUN_SCHEMA)
        write_table(ledger.unlogged(rows, base), runs_path, mode="append")
    return CollectResult(runs=rows, assets=new_assets, ingest=result)


def append_run_log(
    spark: SparkSession,
    runs_path: str,
    requests: DataFrame,
    landed: DataFrame,
    now: dt.datetime,
    months_back: int = 12,
) -> None:
    """Append a refresh-window run row for every request the run log lacks."""
    prepare(spark)
    today = now.date()
    current = spark.read.schema(RUN_SCHEMA).parquet(runs_path)
    todo = requests.select("request_id", *SERIES).join(current.select("request_id"), "request_id", "left_anti")
    parsed = bar_ops.parse_landings(landed.join(todo.select("request_id"), "request_id", "left_semi"))
    outcomes = ledger.run_outcomes(todo, parsed)
    rows = ledger.run_rows(outcomes, req_ops.lookback_start(today, months_back), today, now)
    write_table(materialize(rows), runs_path, mode="append")


def sync_watchlist(
    spark: SparkSession,
    assets: DataFrame,
    watchlist: DataFrame,
    now: dt.datetime,
    *,
    remove_orphans: bool = False,
    assets_path: str | None = None,
    history_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Reconcile the registry with the watchlist; returns ``(actions, report)``.

    The new registry becomes the newest version of the table at ``assets_path``; running the sync again yields only
    ``unchanged`` rows. With ``history_path`` the series switched on or off are recorded in the registry's history.
    """
    prepare(spark)
    actions = materialize(
        assets_ops.sync_actions(assets, watchlist, remove_orphans=remove_orphans)
    )
    if assets_path:
        write_version(assets_ops.apply_sync(assets, actions, now), assets_path)
    if history_path:
        record_registry_changes(spark, history_path, registry_history.sync_changes(actions, now))
    return actions, assets_ops.sync_report(actions)


def record_registry_changes(spark: SparkSession, history_path: str, changes: DataFrame) -> DataFrame:
    """Add changes (series, ``changed_at``, ``is_active``) to the registry's history and return all its versions.

    Changes may come in any order and more than once; when none is new, nothing is written.
    """
    prepare(spark)
    known = read_version(spark, history_path, HISTORY_SCHEMA)
    new = materialize(registry_history.new_changes(known, changes))
    if new.isEmpty():
        return known
    write_version(registry_history.with_changes(known, new), history_path)
    return read_version(spark, history_path, HISTORY_SCHEMA)


def nightly_run(
    spark: SparkSession,
    root: str,
    archive_root: str,
    watchlist: DataFrame,
    assets: DataFrame,
    landed: DataFrame,
    progress: DataFrame,
    now: dt.datetime,
    *,
    assets_path: str,
    ledger_path: str,
    quarantine_path: str,
    attempts_path: str,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Sync the registry, ingest the landed replies, then archive what is due by the new tables.

    Returns the final ledger with ``copied_rows``: the rows this run copied to the archive, 0 for a failed
    copy and NULL for a month that was not due. Rejected replies go to ``quarantine_path`` and archive
    attempts to ``attempts_path``, both with their reasons.
    """
    sync_watchlist(spark, assets, watchlist, now, assets_path=assets_path)
    registry = read_version(spark, assets_path, ASSET_SCHEMA)
    result = ingest(
        spark, root, landed, now,
        progress=progress, ledger_path=ledger_path, quarantine_path=quarantine_path, parsed=parsed,
    )
    current = result.progress if result.progress is not None else progress
    archive = archive_pending(spark, root, archive_root, current, registry, now, ledger_path=ledger_path)
    if archive.outcomes is None:
        return current.withColumn("copied_rows", F.lit(None).cast("bigint"))
    write_table(archive.outcomes, attempts_path, mode="append")
    return archive.progress.join(archive.outcomes.select(*MONTH_KEY, "copied_rows"), MONTH_KEY, "left")
