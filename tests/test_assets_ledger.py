"""Registry, watchlist sync and ledger rules."""

import datetime as dt

from pyspark.sql import functions as F

from barlake.operators import assets as A
from barlake.operators import ledger as L
from barlake.plans import jobs
from barlake.schemas import ASSET_SCHEMA
from barlake.sources.tables import read_version
from barlake.schemas import PROGRESS_SCHEMA

NOW = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)
OLD = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
ASSETS = "ticker string, exchange string, is_active boolean, fetch_frequency_hours int, created_at timestamp, updated_at timestamp"
ATTEMPTS = "ticker string, exchange string, year int, month int, attempt_no int, success boolean, error string, attempted_at timestamp"


def assets(spark, rows):
    return spark.createDataFrame([(t, e, a, 24, OLD, None) for t, e, a in rows], ASSETS)


def series(spark, rows):
    return spark.createDataFrame(rows, "ticker string, exchange string")


def test_register_keeps_inactive_rows(spark):
    reg = A.register_assets(assets(spark, [("F", "v0", False)]), series(spark, [("F", "v0"), ("N", "v0"), ("N", "v0")]), NOW)
    got = {(r["ticker"], r["exchange"]): r for r in reg.collect()}
    assert got[("F", "v0")]["is_active"] is False and got[("F", "v0")]["created_at"] == OLD.replace(tzinfo=None)
    assert got[("N", "v0")]["is_active"] is True and got[("N", "v0")]["fetch_frequency_hours"] == 24
    assert len(got) == 2 and reg.count() == 2


def test_set_active_reports_matches(spark):
    out = A.set_assets_active(assets(spark, [("A", "x", True), ("B", "x", False), ("C", "x", True)]),
                              series(spark, [("A", "x"), ("B", "x"), ("Z", "x")]), True, NOW).collect()
    got = {r["ticker"]: (r["is_active"], r["matched"], r["updated_at"] is not None) for r in out}
    assert got == {"A": (True, True, True), "B": (True, True, True), "C": (True, False, False)}


def test_sync_actions_and_second_sync(spark, scratch):
    reg = assets(spark, [("F", "v0", False), ("O", "v0", True), ("X", "v1", True), ("Y", "v1", False), ("x", "v1", True)])
    wl = series(spark, [("F", "v0"), ("O", "v0"), ("P", "v1"), ("O", "v0"), (" X", "v1")])
    path = f"{scratch}/assets"
    actions, report = jobs.sync_watchlist(spark, reg, wl, NOW, assets_path=path)
    got = {(r["ticker"], r["exchange"]): (r["action"], r["is_active"]) for r in actions.collect()}
    assert got == {
        ("F", "v0"): ("reactivated", True),
        ("O", "v0"): ("unchanged", True),
        ("P", "v1"): ("inserted", True),
        (" X", "v1"): ("inserted", True),
        ("X", "v1"): ("deactivated", False),
        ("x", "v1"): ("deactivated", False),
    }
    assert {r["action"] for r in report.collect()} == {"reactivated", "unchanged", "inserted", "deactivated"}
    again, _ = jobs.sync_watchlist(spark, read_version(spark, path, ASSET_SCHEMA), wl, NOW)
    assert {r["action"] for r in again.collect()} == {"unchanged"}
    refused = A.sync_actions(reg, wl, remove_orphans=True).where(F.col("action") == "error").collect()
    assert {(r["ticker"], r["is_active"]) for r in refused} == {("X", True), ("x", True)}


def test_first_watchlist_entry_is_exact(spark):
    wl = spark.createDataFrame([(3, "A", "x", None), (1, "A", "y", "2020-01-01"), (2, " A", "z", None)],
                               "pos bigint, ticker string, exchange string, start_date string")
    got = {r["ticker"]: (r["exchange"], r["pos"]) for r in A.first_watchlist_entry(wl).collect()}
    assert got == {"A": ("y", 1), " A": ("z", 2)}


def test_ranks_follow_code_points(spark):
    reg = assets(spark, [("b", "x", True), ("B", "x", True), ("A", "y", None), ("A", "x", False)])
    got = [(r["rank"], r["ticker"], r["exchange"]) for r in A.list_assets(reg.repartition(3)).orderBy("rank").collect()]
    assert got == [(1, "A", "x"), (2, "A", "y"), (3, "B", "x"), (4, "b", "x")]


def progress(spark, rows):
    """rows: (ticker, exchange, year, month, archived, attempts, path)."""
    full = [
        (t, e, y, m, dt.date(2024, 1, 1), False, 10, 100, p, None if p is None else p[5:], a, n, None, None, OLD, OLD)
        for t, e, y, m, a, n, p in rows
    ]
    return spark.createDataFrame(full, PROGRESS_SCHEMA)


def test_pending_archive_predicates(spark):
    p = progress(spark, [
        ("A", "x", 2024, 1, None, 0, "data/a"),
        ("A", "x", 2024, 2, False, 2, "data/b"),
        ("A", "x", 2024, 3, False, 3, "data/c"),
        ("A", "x", 2024, 4, False, 0, None),
        ("B", "x", 2024, 1, False, 0, "data/d"),
        ("C", "x", 2024, 1, False, 0, "data/e"),
        ("A", "x", 2024, 5, True, 0, "data/f"),
        ("A", "x", 2024, 6, False, None, "data/g"),
    ])
    reg = assets(spark, [("A", "x", True), ("B", "x", False)])
    got = sorted(r["month"] for r in L.pending_archive(p, reg).collect())
    assert got == [1, 2]
    assert [r["month"] for r in L.exhausted_months(p).collect()] == [3]


def test_upsert_resets_archive_state(spark):
    p = progress(spark, [("A", "x", 2024, 1, True, 2, "data/a"), ("A", "x", 2024, 2, True, 1, "data/b")])
    counts = spark.createDataFrame([(7, "A", "x", 2024, 1, 5), (9, "A", "x", 2024, 1, 3)],
                                   "request_id bigint, ticker string, exchange string, year int, month int, records bigint")
    out = {r["month"]: r for r in L.upsert_progress(p, L.fresh_progress(counts, None, NOW)).collect()}
    assert out[1]["archived"] is False and out[1]["archive_attempts"] == 0 and out[1]["records_count"] == 3
    assert out[1]["local_file_path"] == "data/A/x/2024/01/A_x_202401.parquet"
    assert out[2]["archived"] is True and out[2]["archive_attempts"] == 1


def test_fail_fail_succeed(spark):
    p = progress(spark, [("A", "x", 2024, 1, False, 0, "data/a"), ("A", "x", 2024, 2, False, None, "data/b")])
    t = [dt.datetime(2024, 3, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    att = spark.createDataFrame([
        ("A", "x", 2024, 1, 1, False, "boom", t[0]),
        ("A", "x", 2024, 1, 2, False, "boom", t[1]),
        ("A", "x", 2024, 1, 2, False, "boom", t[1]),
        ("A", "x", 2024, 1, 3, True, None, t[2]),
        ("A", "x", 2024, 2, 1, False, "", t[0]),
        ("Z", "x", 2024, 1, 1, True, None, t[0]),
    ], ATTEMPTS)
    out = {r["month"]: r for r in L.apply_attempts(p, att).collect()}
    assert (out[1]["archived"], out[1]["archive_attempts"], out[1]["archive_error"]) == (True, 3, None)
    assert (out[2]["archived"], out[2]["archive_attempts"], out[2]["archive_error"]) == (False, None, "")
    res = {r["month"]: r for r in L.attempt_outcomes(att).where(F.col("ticker") == "A").collect()}
    assert (res[1]["outcome"], res[1]["first_success"], res[1]["tries"]) == ("archived", 3, 3)
    assert (res[2]["outcome"], res[2]["last_error"]) == ("retry", "")
    summary = L.archive_summary(att).first()
    assert (summary["archived"], summary["failed"]) == (2, 1)
    assert summary["failures"] == "data/A/x/2024/02/A_x_202402.parquet: "


def test_archive_summary_empty(spark):
    s = L.archive_summary(spark.createDataFrame([], ATTEMPTS)).first()
    assert (s["archived"], s["failed"], s["failures"]) == (0, 0, "")


def _minutes(spark, ticker, year, month, first, n, folder_month=None):
    """``n`` stored bars, one per minute from ``first``, filed under ``(year, folder_month)``."""
    start = int(first.timestamp())
    return spark.range(n).select(
        F.lit(ticker).alias("ticker"),
        F.lit("x").alias("exchange"),
        F.lit(year).alias("year"),
        F.lit(folder_month or month).alias("month"),
        F.timestamp_seconds(F.lit(start) + F.col("id") * 60).alias("timestamp"),
    )


def test_month_complete_needs_every_minute_of_a_past_month(spark):
    utc = dt.timezone.utc
    feb, mar = dt.datetime(2023, 2, 1, tzinfo=utc), dt.datetime(2023, 3, 1, tzinfo=utc)
    stored = (
        _minutes(spark, "A", 2023, 2, feb, 28 * 1440)
        .unionByName(_minutes(spark, "A", 2023, 2, feb, 10))
        .unionByName(_minutes(spark, "A", 2023, 3, mar, 31 * 1440 - 1))
        # a February bar filed under March does not fill March's last minute
        .unionByName(_minutes(spark, "A", 2023, 2, feb, 1, folder_month=3))
        .unionByName(_minutes(spark, "B", 2025, 1, dt.datetime(2025, 1, 1, tzinfo=utc), 14 * 1440))
    )
    p = progress(spark, [
        ("A", "x", 2023, 2, False, 0, "data/a"),
        ("A", "x", 2023, 3, False, 0, "data/b"),
        ("A", "x", 2023, 4, False, 0, "data/c"),
        ("B", "x", 2025, 1, False, 0, "data/d"),
    ]).withColumn("is_month_complete", F.col("month") == 4)
    out = {(r["ticker"], r["month"]): r for r in L.complete_months(p, stored.repartition(4), dt.date(2025, 1, 15), NOW).collect()}
    assert len(out) == 4
    feb_row = out[("A", 2)]
    assert (feb_row["is_month_complete"], feb_row["stored_minutes"]) == (True, 28 * 1440)
    assert feb_row["updated_at"] == NOW.replace(tzinfo=None)
    assert (out[("A", 3)]["is_month_complete"], out[("A", 3)]["stored_minutes"]) == (False, 31 * 1440 - 1)
    assert out[("A", 3)]["updated_at"] == OLD.replace(tzinfo=None)
    # the flag was set, but the store holds nothing for the month: it is cleared
    assert (out[("A", 4)]["is_month_complete"], out[("A", 4)]["stored_minutes"]) == (False, 0)
    assert out[("A", 4)]["updated_at"] == NOW.replace(tzinfo=None)
    # the month of the clock is never complete
    assert out[("B", 1)]["is_month_complete"] is False


def test_refresh_due_follows_the_fetch_frequency(spark):
    RUNS = "request_id bigint, ticker string, exchange string, status string, completed_at timestamp"
    reg = spark.createDataFrame([
        ("A", "x", True, 24, OLD, None),
        ("B", "x", True, None, OLD, None),
        ("C", "x", True, 6, OLD, None),
        ("D", "x", False, 24, OLD, None),
        ("E", "x", True, 24, OLD, None),
    ], ASSETS)
    hours = [dt.timedelta(hours=h) for h in (0, 23, 25, 5)]
    runs = spark.createDataFrame([
        (1, "A", "x", "completed", NOW - hours[2]),
        (2, "A", "x", "completed", NOW - hours[1]),
        (3, "B", "x", "completed", NOW - hours[2]),
        (4, "B", "x", "failed", NOW - hours[0]),
        (5, "C", "x", "completed", NOW - hours[3]),
        (6, "E", "x", "failed", NOW - hours[0]),
        (7, "E", "x", "completed", None),
    ], RUNS)
    got = {r["ticker"]: (r["fetch_frequency_hours"], r["due"]) for r in A.refresh_due(reg, runs, NOW).collect()}
    assert got == {"A": (24, False), "B": (24, True), "C": (6, False), "E": (24, True)}
