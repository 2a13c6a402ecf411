"""Request validation, vendor windows and request planning."""

import datetime as dt

from pyspark.sql import functions as F

from barlake.operators import requests as req

# Requests below are made up for the test.
ROWS = [
    (1, "", "2022-03-05", None, None),
    (2, None, None, None, "2022-03-05"),
    (3, "DOTX", None, None, "5 March 2022"),
    (4, "DOTX", "2022.03.05", None, None),
    (5, "DOTX", "2022-03-05", "2022-03-32", None),
    (6, "DOTX", "2022-11-01", "2022-3-5", None),
    (7, "DOTX", "2022-03-05", "2022-3-5", None),
    (8, "DOTX", "2022-03-05", "", None),
    (9, "DOTX", "2022-03-05", "2022-04-09", "2022-07-01"),
    (10, " ", "", "", ""),
    (11, "DOTX", "soon", "later", "2022-07-01"),
    (12, "DOTX", "2022-3-15", "2022-03-14", None),
]
SCHEMA = "request_id bigint, ticker string, start_date string, end_date string, specific_date string"


def _requests(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("exchange", F.lit("tiingo"))


def test_validation_errors(spark):
    got = dict(req.validate_requests(_requests(spark)).collect())
    assert got[1] == got[2] == "Ticker symbol is required"
    assert got[3] == "Invalid date format: 5 March 2022. Use YYYY-MM-DD format"
    assert got[4] == "Invalid date format: 2022.03.05. Use YYYY-MM-DD format"
    assert got[5] == "Invalid date format: 2022-03-32. Use YYYY-MM-DD format"
    assert got[6] == "Start date must be before or equal to end date"
    assert got[12] == "Start date must be before or equal to end date"
    for ok in (7, 8, 9, 10, 11):
        assert got[ok] is None, ok


def test_windows(spark):
    got = {r["request_id"]: (r["window_start"], r["window_end"]) for r in req.resolve_windows(_requests(spark)).collect()}
    assert got[7] == (dt.date(2022, 3, 5), dt.date(2022, 3, 5))
    assert got[8] == (dt.date(2022, 3, 5), None)
    assert got[9] == (dt.date(2022, 7, 1), None)
    assert got[10] == (None, None)
    assert got[11] == (dt.date(2022, 7, 1), None)
    assert 1 not in got and 6 not in got


def test_lookback_start_uses_thirty_day_months():
    assert req.lookback_start(dt.date(2024, 3, 1), 12) == dt.date(2023, 3, 7)
    assert req.lookback_start(dt.date(2025, 1, 15), 12) == dt.date(2024, 1, 21)


def test_planned_ids_are_new_and_unique(spark):
    series = spark.createDataFrame([("A", "x"), ("B", "x"), ("a", "x")], "ticker string, exchange string")
    out = req.plan_requests(series.repartition(3), after=500, window="backfill").collect()
    ids = [r["request_id"] for r in out]
    assert len(set(ids)) == 3 and min(ids) > 500
    assert {r["start_date"] for r in out} == {"2012-01-01"}
    assert all(r["end_date"] is None and r["specific_date"] is None for r in out)


def test_gap_requests_merge_touching_days_within_a_month(spark):
    def ts(*a):
        return dt.datetime(*a, tzinfo=dt.timezone.utc)

    gaps = spark.createDataFrame([
        ("A", "x", 2024, 1, ts(2024, 1, 3, 10, 0), ts(2024, 1, 3, 10, 4), 5),
        ("A", "x", 2024, 1, ts(2024, 1, 3, 23, 58), ts(2024, 1, 4, 0, 1), 4),
        ("A", "x", 2024, 1, ts(2024, 1, 5, 12, 0), ts(2024, 1, 5, 12, 0), 1),
        ("A", "x", 2024, 1, ts(2024, 1, 9, 1, 0), ts(2024, 1, 9, 1, 1), 2),
        ("A", "x", 2024, 2, ts(2024, 2, 1, 0, 1), ts(2024, 2, 1, 0, 1), 1),
        ("Q", "x", 2024, 1, ts(2024, 1, 3, 10, 0), ts(2024, 1, 3, 10, 4), 5),
    ], "ticker string, exchange string, year int, month int, gap_start timestamp, gap_end timestamp, missing_minutes bigint")
    active = spark.createDataFrame([("A", "x"), ("A", "x")], "ticker string, exchange string")
    out = req.gap_requests(gaps.repartition(3), active, after=100).orderBy("request_id").collect()
    got = [(r["request_id"], r["start_date"], r["end_date"], r["gaps"], r["missing_minutes"]) for r in out]
    assert got == [
        (101, "2024-01-03", "2024-01-05", 3, 10),
        (102, "2024-01-09", "2024-01-09", 1, 2),
        (103, "2024-02-01", "2024-02-01", 1, 1),
    ]
    assert all(r["ticker"] == "A" and r["specific_date"] is None for r in out)


def test_watchlist_backfill_takes_the_first_valid_start(spark):
    from barlake.operators.assets import first_watchlist_entry

    # A made-up watchlist: a ticker listed twice, an unpadded, an impossible and a padded date.
    watchlist = spark.createDataFrame([
        (3, "A", "y", "2020-01-01"),
        (1, "A", "x", "2023-6-1"),
        (2, "B", "x", "2023-02-29"),
        (4, "C", "x", " 2023-01-01"),
        (5, "D", "x", None),
    ], "pos bigint, ticker string, exchange string, start_date string")
    series = spark.createDataFrame(
        [("A", "x"), ("A", "y"), ("B", "x"), ("C", "x"), ("E", "x"), ("E", "x")],
        "ticker string, exchange string",
    )
    out = req.watchlist_backfill(series.repartition(3), first_watchlist_entry(watchlist), after=10)
    got = [(r["request_id"], r["ticker"], r["exchange"], r["start_date"], r["start_source"])
           for r in out.orderBy("request_id").collect()]
    assert got == [
        (11, "A", "x", "2023-06-01", "watchlist"),
        (12, "A", "y", "2023-06-01", "watchlist"),
        (13, "B", "x", "2012-01-01", "default"),
        (14, "C", "x", "2012-01-01", "default"),
        (15, "E", "x", "2012-01-01", "default"),
    ]


def test_gap_requests_number_spans_of_two_folders_on_one_day(spark):
    def ts(*a):
        return dt.datetime(*a, tzinfo=dt.timezone.utc)

    # A bar filed under March opens a March-folder gap on the last day of February.
    gaps = spark.createDataFrame([
        ("A", "x", 2024, 3, ts(2024, 2, 29, 23, 1), ts(2024, 3, 1, 0, 5), 65),
        ("A", "x", 2024, 2, ts(2024, 2, 29, 10, 0), ts(2024, 2, 29, 10, 1), 2),
    ], "ticker string, exchange string, year int, month int, gap_start timestamp, gap_end timestamp, missing_minutes bigint")
    active = spark.createDataFrame([("A", "x")], "ticker string, exchange string")
    out = req.gap_requests(gaps, active, after=0).orderBy("request_id").collect()
    assert [(r["request_id"], r["start_date"], r["end_date"]) for r in out] == [
        (1, "2024-02-29", "2024-02-29"),
        (2, "2024-02-29", "2024-03-01"),
    ]


def test_uncovered_days(spark):
    def run(ticker, start, end, started, status="completed"):
        return ticker, "x", dt.date.fromisoformat(start), dt.date.fromisoformat(end), status, started and dt.datetime.fromisoformat(started + "T12:00:00+00:00")

    runs = [
        run("gaps", "2024-01-03", "2024-01-05", "2024-02-01"),
        run("gaps", "2024-01-04", "2024-01-04", "2024-02-01"),  # inside the first
        run("gaps", "2024-01-06", "2024-01-07", "2024-02-01"),  # touches it
        run("gaps", "2024-01-09", "2024-01-12", "2024-01-11"),  # could not fetch the 11th and 12th
        run("gaps", "2024-01-15", "2024-01-16", None),
        run("gaps", "2024-01-15", "2024-01-16", "2024-02-01", "failed"),
        run("full", "2011-01-01", "2024-01-09", "2024-02-01"),
        run("full", "2024-01-05", "2030-01-01", "2024-02-01"),
        run("FULL", "2024-01-01", "2024-01-19", "2024-01-01"),  # started before any of its days was over
        run("off", "2024-01-05", "2024-01-06", "2024-02-01"),
    ]
    log = spark.createDataFrame(
        runs, "ticker string, exchange string, start_date date, end_date date, status string, started_at timestamp"
    )
    series = spark.createDataFrame([("gaps", "x"), ("full", "x"), ("FULL", "x")], "ticker string, exchange string")
    as_of = dt.date(2024, 1, 20)
    planned = req.plan_uncovered(series, log, after=7, as_of=as_of, start="2024-01-01").orderBy("request_id")
    assert [tuple(r)[:5] for r in planned.collect()] == [
        (8, "FULL", "x", "2024-01-01", "2024-01-20"),
        (9, "gaps", "x", "2024-01-01", "2024-01-02"),
        (10, "gaps", "x", "2024-01-08", "2024-01-08"),
        (11, "gaps", "x", "2024-01-11", "2024-01-20"),
    ]
    done = planned.selectExpr(
        "ticker", "exchange", "date(start_date) start_date", "date(end_date) end_date", "'completed' status",
        "timestamp '2024-01-21 00:00:00' started_at",
    )
    assert req.plan_uncovered(series, log.unionByName(done), after=7, as_of=as_of, start="2024-01-01").isEmpty()
