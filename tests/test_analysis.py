"""Daily summaries, even series, comparisons and plausibility, against results worked out by hand."""

import datetime as dt
import math

import pytest

from barlake.operators import analysis, audit
from barlake.operators.resample import resample_bars
from barlake.plans import jobs
from barlake.schemas import LANDED_SCHEMA, PROGRESS_SCHEMA, STORE_SCHEMA, TICK_SCHEMA
from barlake.sources import store
from barlake.sources.tables import read_version

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 31, 23, 57, tzinfo=UTC)
NOW = dt.datetime(2025, 1, 15, tzinfo=UTC)
BAR_SCHEMA = (
    "ticker string, exchange string, timestamp timestamp, open double, high double, low double, close double, "
    "volume double, volumeNotional double, tradesDone bigint, request_id bigint, pos int"
)


def bars(spark, rows):
    """rows: (seconds after T0, open, high, low, close, volume, notional, trades), all of one series."""
    data = [("A", "x", T0 + dt.timedelta(seconds=r[0]), *r[1:], 1, i) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, BAR_SCHEMA)


def test_daily_summary(spark):
    rows = [
        (0, 9.0, 9.0, 9.0, 9.0, 1.0, 1.0, 1),  # replaced by the next write of the same time
        (0, 10.0, 12.0, 9.0, 10.0, 2.0, 20.0, 3),
        (30, 1.0, 1.0, 1.0, 1.0, None, 7.0, None),  # between two minutes: in no pair
        (60, None, None, 8.0, 20.0, 3.0, 60.0, 4),
        (240, 5.0, 5.0, 5.0, 30.0, 0.0, 0.0, 0),  # the next day
    ]
    first, second = sorted(analysis.daily_summary(bars(spark, rows)).collect(), key=lambda r: r["day"])
    assert tuple(first)[:11] == ("A", "x", dt.date(2024, 1, 31), 3, 10.0, 12.0, 1.0, 20.0, 5.0, 87.0, 7)
    assert (first["vwap"], first["day_return"]) == (16.0, None)
    assert first["volatility"] == pytest.approx(math.log(2))
    assert (second["bars"], second["vwap"], second["day_return"], second["volatility"]) == (1, None, 0.5, None)


def test_regular_minutes_fill_gaps_within_a_day(spark):
    rows = [
        (0, 1.0, 2.0, 1.0, 2.0, 5.0, 9.0, 1),
        (20, 1.0, 3.0, 1.0, 3.0, 6.0, 9.0, 2),  # same minute, later time
        (120, 4.0, 4.0, 4.0, None, None, 1.0, 1),
        (240, 7.0, 7.0, 7.0, None, 1.0, 1.0, 1),
        (360, 8.0, 8.0, 8.0, 8.0, 1.0, 1.0, 1),
    ]
    got = analysis.regular_minutes(bars(spark, rows)).orderBy("timestamp").collect()
    minutes = [int((r["timestamp"].replace(tzinfo=UTC) - T0).total_seconds()) // 60 for r in got]
    assert minutes == [0, 1, 2, 4, 5, 6]
    assert [r["filled"] for r in got] == [False, True, False, False, True, False]
    assert tuple(got[1])[3:] == (3.0, 3.0, 3.0, 3.0, 0.0, 0.0, 0, True)
    assert (got[0]["close"], got[2]["close"], got[2]["volume"]) == (3.0, None, None)
    assert tuple(got[4])[3:7] == (None,) * 4  # nothing is carried over midnight


def test_compare_with_trades(spark):
    vendor = bars(spark, [
        (0, 1.0, 10.0, 5.0, 8.0, 4.0, 1.0, 1),
        (60, 1.0, 10.0, 5.0, 0.0, None, 1.0, 1),
        (120, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1),
    ])
    # Trades made up for the test.
    trades = [(i, "A", "x", T0 + dt.timedelta(seconds=s), p, 2.0, "buy", T0) for i, (s, p) in enumerate([(1, 6.0), (61, 11.0), (181, 3.0)])]
    traded = resample_bars(spark.createDataFrame(trades, TICK_SCHEMA))
    jan, feb = sorted(tuple(r) for r in analysis.compare_with_trades(vendor, traded).collect())
    assert jan == ("A", "x", 2024, 1, 2, 1, 0, 1, 0.25, 4.0, 2.0)
    assert feb == ("A", "x", 2024, 2, 0, 0, 1, 0, None, None, None)


def test_implausible_bars_list_every_reason(spark):
    rows = [
        (0, 1.0, 2.0, 1.0, 2.0, None, None, None),
        (1, None, 2.0, 1.0, 3.0, -1.0, 0.0, 0),
        (2, 0.0, 2.0, 0.5, 1.0, 0.0, 0.0, 0),
        (3, None, None, None, None, 0.0, 0.0, -1),
    ]
    got = analysis.implausible_bars(bars(spark, rows)).orderBy("timestamp").collect()
    assert [r["reasons"] for r in got] == [
        ["missing_price", "outside_range", "negative_volume"],
        ["price_not_positive", "outside_range"],
        ["missing_price", "negative_volume"],
    ]


def month_row(ticker, month, archived):
    return (ticker, "x", 2024, month, dt.date(2024, 1, 1), False, 1, 1, "data/f", "f", archived, 0, None, None, None, None)


def stored(spark, rows):
    """rows: (ticker, month, minute, close)."""
    data = [(T0 + dt.timedelta(minutes=m), 1.0, 1.0, 1.0, c, None, 1.0, 1, None, None, None, t, "x", 2024, month) for t, month, m, c in rows]
    return spark.createDataFrame(data, STORE_SCHEMA)


def test_archive_drift_pairs_rows(spark):
    ledger = spark.createDataFrame([month_row(t, 1, t != "Z") for t in "ABCDEZ"], PROGRESS_SCHEMA)
    left = stored(spark, [("A", 1, 0, 1.0), ("A", 1, 0, 1.0), ("B", 1, 0, 1.0), ("B", 1, 0, 1.0), ("C", 1, 0, 1.0), ("Z", 1, 0, 1.0)])
    right = stored(spark, [("A", 1, 0, 1.0), ("A", 1, 0, 1.0), ("B", 1, 0, 1.0), ("B", 1, 0, 2.0), ("D", 1, 0, 1.0)])
    got = sorted((r[0], *tuple(r)[4:]) for r in audit.archive_drift(ledger, left, right).collect())
    assert got == [
        ("A", 2, 2, 0, 0, "ok"),
        ("B", 2, 2, 1, 1, "drifted"),
        ("C", 1, 0, 1, 0, "missing_in_archive"),
        ("D", 0, 1, 0, 1, "missing_in_store"),
        ("E", 0, 0, 0, 0, "missing_in_both"),
    ]


def test_restore_brings_back_only_lost_months(spark, scratch):
    root = f"{scratch}/store"
    jobs.import_store(spark, stored(spark, [("A", 1, 0, 1.0)]), root)
    ledger = spark.createDataFrame([month_row("A", 1, True), month_row("B", 1, None), month_row("C", 1, True)], PROGRESS_SCHEMA)
    archive = stored(spark, [("A", 1, 0, 9.0), ("B", 1, 5, 2.0), ("B", 1, 5, 2.0)])
    months = jobs.restore_lost_months(spark, root, ledger, archive, f"{scratch}/report")
    assert [r["close"] for r in jobs.touched_rows(spark, root, months).collect()] == [2.0, 2.0]
    assert [r["ticker"] for r in spark.read.parquet(f"{scratch}/report").collect()] == ["C"]
    assert jobs.restore_lost_months(spark, root, ledger, archive, f"{scratch}/report2").isEmpty()
    assert sorted(r["close"] for r in store.read_store(spark, root).collect()) == [1.0, 2.0, 2.0]


def test_nightly_run_archives_by_the_new_registry(spark, scratch):
    root = f"{scratch}/store"
    jobs.import_store(spark, stored(spark, [("OLD", 1, 0, 1.0), ("NEW", 1, 0, 1.0), ("NEW", 1, 1, 1.0)]), root)
    ledger = spark.createDataFrame([month_row("OLD", 1, False), month_row("NEW", 1, False)], PROGRESS_SCHEMA)
    assets = spark.createDataFrame([("OLD", "x", True, 24, None, None)], "ticker string, exchange string, is_active boolean, fetch_frequency_hours int, created_at timestamp, updated_at timestamp")
    watchlist = spark.createDataFrame([(0, "NEW", "x", None)], "pos bigint, ticker string, exchange string, start_date string")
    # Replies made up for the test: one new bar for the listed series, and one unreadable text.
    good = '[{"ticker": "x", "priceData": [{"date": "2024-01-05T00:00:00Z", "close": 3.0}]}]'
    landed = spark.createDataFrame([(1, "NEW", "x", good, T0), (2, "NEW", "x", "busy", T0)], LANDED_SCHEMA)
    final = jobs.nightly_run(
        spark, root, f"{scratch}/archive", watchlist, assets, landed, ledger, NOW, assets_path=f"{scratch}/assets",
        ledger_path=f"{scratch}/ledger", quarantine_path=f"{scratch}/bad", attempts_path=f"{scratch}/attempts",
    )
    got = {r["ticker"]: (r["archived"], r["archive_attempts"], r["copied_rows"]) for r in final.collect()}
    assert got == {"OLD": (False, 0, None), "NEW": (True, 1, 3)}
    assert {r["ticker"]: r["archived"] for r in read_version(spark, f"{scratch}/ledger", PROGRESS_SCHEMA).collect()} == {"OLD": False, "NEW": True}
    assert [r["request_id"] for r in spark.read.parquet(f"{scratch}/bad").collect()] == [2]
