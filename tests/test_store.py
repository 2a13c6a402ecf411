"""The month store: merge rules, sorting, untouched months, replay and odd series names."""

import datetime as dt
import glob
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barlake.operators import bars as bar_ops
from barlake.plans import jobs
from barlake.schemas import LANDED_SCHEMA, STORED_BAR_COLUMNS
from barlake.sources import store

NOW = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def bar(minute, close, **extra):
    b = {"date": (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S.000Z"), "close": close}
    b.update(extra)
    return b


def body(bars):
    # A vendor reply made up for the test.
    return json.dumps([{"ticker": "x", "baseCurrency": "x", "quoteCurrency": "usd", "priceData": bars}])


def landed(spark, rows):
    """rows: (request_id, ticker, exchange, bars or raw text)."""
    out = []
    for i, (rid, t, e, b) in enumerate(rows):
        text = b if isinstance(b, str) else body(b)
        out.append((rid, t, e, text, T0 + dt.timedelta(days=i)))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def store_rows(spark, root):
    return sorted(
        (r["ticker"], r["exchange"], r["year"], r["month"], r["timestamp"], r["close"], r["volume"])
        for r in store.read_store(spark, root).collect()
    )


def keys(months):
    return sorted(tuple(r) for r in months.collect())


def files_sorted(root):
    for f in glob.glob(os.path.join(root, "**", "*.parquet"), recursive=True):
        ts = pq.read_table(f, columns=["timestamp"]).column("timestamp").to_pylist()
        assert ts == sorted(ts), f


def test_first_write_keeps_only_needed_columns(spark, scratch):
    root = f"{scratch}/store"
    res = jobs.ingest(spark, root, landed(spark, [(1, "BTCUSD", "tiingo", [bar(0, 1.0, open=1), bar(1, 2.0, open=2)])]), NOW)
    rows = store.read_store(spark, root).select(*STORED_BAR_COLUMNS).collect()
    assert len(rows) == 2 and keys(res.months) == [("BTCUSD", "tiingo", 2024, 1)]
    assert {r["ticker"] for r in rows} == {"BTCUSD"}
    assert "date" not in store.read_store(spark, root).columns


def test_empty_batch_is_refused(spark, scratch):
    empty = bar_ops.accepted_bars(bar_ops.parse_landings(landed(spark, [(1, "A", "x", "[]")])))
    with pytest.raises(jobs.EmptyBatchError):
        jobs.write_new_months(spark, f"{scratch}/store", empty)
    with pytest.raises(jobs.EmptyBatchError):
        jobs.upsert_bars(spark, f"{scratch}/store", empty)


def test_append_then_replace(spark, scratch):
    root = f"{scratch}/store"
    jobs.ingest(spark, root, landed(spark, [(1, "B", "t", [bar(0, 3.25)])]), NOW)
    jobs.ingest(spark, root, landed(spark, [(2, "B", "t", [bar(2, 3.5)])]), NOW)
    assert [r[5] for r in store_rows(spark, root)] == [3.25, 3.5]
    jobs.ingest(spark, root, landed(spark, [(3, "B", "t", [bar(0, 2.75)])]), NOW)
    assert [r[5] for r in store_rows(spark, root)] == [2.75, 3.5]
    files_sorted(root)


def test_latest_write_wins_whole(spark, scratch):
    root = f"{scratch}/store"
    first = [bar(0, 1.0, volume=5.0), bar(3, 3.0), bar(0, 2.0, volume=6.0)]
    jobs.ingest(spark, root, landed(spark, [(1, "B", "t", first), (2, "B", "u", [bar(0, 9.0)])]), NOW)
    rows = store_rows(spark, root)
    assert [(r[1], r[5], r[6]) for r in rows] == [("t", 2.0, 6.0), ("t", 3.0, None), ("u", 9.0, None)]
    jobs.ingest(spark, root, landed(spark, [(3, "B", "t", [bar(0, 7.0, volume=None)])]), NOW)
    rows = store_rows(spark, root)
    assert [(r[1], r[5], r[6]) for r in rows] == [("t", 7.0, None), ("t", 3.0, None), ("u", 9.0, None)]


def test_older_request_does_not_replace_newer(spark, scratch):
    root = f"{scratch}/store"
    jobs.ingest(spark, root, landed(spark, [(9, "B", "t", [bar(0, 9.0)])]), NOW)
    jobs.ingest(spark, root, landed(spark, [(5, "B", "t", [bar(0, 5.0)])]), NOW)
    assert [r[5] for r in store_rows(spark, root)] == [9.0]


def test_offset_time_goes_to_utc_month(spark, scratch):
    root = f"{scratch}/store"
    b = [{"date": "2024-01-31T23:30:00-05:00", "close": 1.0}, {"timestamp": "2024-01-15T00:00:00Z", "close": 2.0}]
    res = jobs.ingest(spark, root, landed(spark, [(1, "B", "t", b)]), NOW)
    assert keys(res.months) == [("B", "t", 2024, 1), ("B", "t", 2024, 2)]


def test_untimed_bar_rejects_the_whole_request(spark, scratch):
    root = f"{scratch}/store"
    b = [bar(0, 1.0), {"close": 2.0}]
    res = jobs.ingest(spark, root, landed(spark, [(1, "B", "t", b), (2, "C", "t", [bar(0, 3.0)])]), NOW,
                      quarantine_path=f"{scratch}/quarantine")
    assert keys(res.months) == [("C", "t", 2024, 1)]
    q = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(r["request_id"], r["reason"]) for r in q] == [(1, "bar_without_time")]


def test_odd_series_names_round_trip(spark, scratch):
    root = f"{scratch}/store"
    names = [("007", "x"), ("BTC/USD", "ex"), (" ABC", "Ex"), ("", "x")]
    rows = [(i + 1, t, e, [bar(i, float(i))]) for i, (t, e) in enumerate(names)]
    jobs.ingest(spark, root, landed(spark, rows), NOW)
    got = {(r[0], r[1]) for r in store_rows(spark, root)}
    assert got == set(names)


def test_untouched_months_keep_their_files_and_replay_changes_nothing(spark, scratch):
    root = f"{scratch}/store"
    feb = [{"date": "2024-02-01T00:00:00Z", "close": 1.0}]
    jobs.ingest(spark, root, landed(spark, [(1, "B", "t", feb), (2, "B", "t", [bar(0, 2.0)])]), NOW)
    feb_files = sorted(glob.glob(f"{root}/ticker=B/exchange=t/year=2024/month=2/*.parquet"))
    batch = landed(spark, [(3, "B", "t", [bar(5, 4.0), bar(1, 3.0)])])
    jobs.ingest(spark, root, batch, NOW)
    once = store_rows(spark, root)
    jobs.ingest(spark, root, batch, NOW)
    assert store_rows(spark, root) == once
    assert sorted(glob.glob(f"{root}/ticker=B/exchange=t/year=2024/month=2/*.parquet")) == feb_files
    files_sorted(root)


def test_result_does_not_depend_on_partitioning(spark, scratch):
    rows = [(i, "B", "t", [bar(j, float(i * 10 + j)) for j in range(i % 4, 8)]) for i in range(1, 9)]
    df = landed(spark, rows)
    jobs.ingest(spark, f"{scratch}/a", df.repartition(1), NOW)
    jobs.ingest(spark, f"{scratch}/b", df.repartition(7), NOW)
    assert store_rows(spark, f"{scratch}/a") == store_rows(spark, f"{scratch}/b")


def test_missing_months_are_reported(spark, scratch):
    root = f"{scratch}/store"
    jobs.ingest(spark, root, landed(spark, [(1, "B", "t", [bar(0, 1.0)])]), NOW)
    months = spark.createDataFrame([("B", "t", 2024, 1), ("B", "t", 2024, 3)], "ticker string, exchange string, year int, month int")
    assert [tuple(r) for r in store.missing_months(spark, root, months).collect()] == [("B", "t", 2024, 3)]


def test_read_months_opens_only_their_files(spark, scratch):
    root = f"{scratch}/store"
    may = [{"date": "2024-05-01T00:00:00Z", "close": 1.0}]
    rows = [(i, f"T{i}", "t", may if i % 2 else [bar(0, 1.0)]) for i in range(1, 9)]
    jobs.ingest(spark, root, landed(spark, rows), NOW)
    # Every other file is spoilt on purpose, so a read that opened one would fail.
    for path in glob.glob(f"{root}/ticker=*/**/*.parquet", recursive=True):
        if "ticker=T2/" not in path:
            with open(path, "wb") as f:
                f.write(b"spoilt")
    wanted = spark.createDataFrame([("T2", "t", 2024, 1), ("T9", "t", 2024, 1)], store.MONTH_SCHEMA)
    got = store.read_months(spark, root, store.month_set(wanted))
    assert [r["ticker"] for r in got.collect()] == ["T2"]


def test_stopped_ledger_write_loses_no_row(spark, scratch):
    from barlake.sources.tables import read_version, write_version

    path = f"{scratch}/ledger"
    assert read_version(spark, path, "id bigint").count() == 0
    write_version(spark.range(3), path)
    os.makedirs(f"{path}/v00000002/_temporary")  # what a write stopped half-way leaves behind
    assert read_version(spark, path, "id bigint").count() == 3
    write_version(read_version(spark, path, "id bigint").where("id > 0"), path)
    assert sorted(r["id"] for r in read_version(spark, path, "id bigint").collect()) == [1, 2]


def test_mark_complete_months_reads_only_unmarked_past_months(spark, scratch):
    from pyspark.sql import functions as F

    from barlake.schemas import PROGRESS_SCHEMA

    feb = int(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc).timestamp())
    mar = int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp())

    def minutes(start, n, month):
        return spark.range(n).select(
            F.lit("A").alias("ticker"), F.lit("x").alias("exchange"),
            F.lit(2024).alias("year"), F.lit(month).alias("month"),
            F.timestamp_seconds(F.lit(start) + F.col("id") * 60).alias("timestamp"),
            F.lit(1.0).alias("close"),
        )

    root = os.path.join(scratch, "store")
    jobs.import_store(spark, minutes(feb, 29 * 1440, 2).unionByName(minutes(mar, 100, 3)), root)
    old = dt.datetime(2024, 4, 1)
    rows = [("A", "x", 2024, m, dt.date(2024, 4, 1), False, 1, 1, None, None, False, 0, None, None, old, old)
            for m in (2, 3)]
    ledger_path = os.path.join(scratch, "ledger")
    first = jobs.mark_complete_months(spark, root, spark.createDataFrame(rows, PROGRESS_SCHEMA), NOW, ledger_path=ledger_path)
    got = {r["month"]: (r["is_month_complete"], r["updated_at"]) for r in first.collect()}
    assert got == {2: (True, NOW.replace(tzinfo=None)), 3: (False, old)}
    # A second pass keeps February marked and leaves March open.
    again = jobs.mark_complete_months(spark, root, first, NOW)
    assert sorted((r["month"], r["is_month_complete"]) for r in again.collect()) == [(2, True), (3, False)]


def test_declared_columns_outlive_batches_without_them(spark, scratch):
    root, archive = f"{scratch}/store", f"{scratch}/archive"
    at = lambda minute, month=1: dt.datetime(2024, month, 5, 0, minute, tzinfo=dt.timezone.utc)
    kind = "ticker string, exchange string, year int, month int, timestamp timestamp, close double"
    jobs.import_store(spark, spark.createDataFrame([("A", "x", 2024, 1, at(0), 1.0), ("A", "x", 2024, 1, at(1), 1.0), ("A", "x", 2024, 2, at(0, 2), 1.0)], kind), root)
    sided = spark.createDataFrame([("A", "x", 2024, 1, at(1), 2.0, 7.0), ("A", "x", 2024, 1, at(2), 2.0, 8.0), ("A", "x", 2024, 1, at(3), 2.0, None)], f"{kind}, buyVolume double")
    jobs.upsert_bars(spark, root, sided, incoming_wins=True, extra_columns={"buyVolume": "double"})
    months = jobs.upsert_bars(spark, root, spark.createDataFrame([("A", "x", 2024, 1, at(2), 3.0, 9)], f"{kind}, request_id bigint"))
    held = lambda where: sorted((r.timestamp.minute, r.close, r.buyVolume) for r in store.read_store(spark, where).where("month = 1").collect())
    want = [(0, 1.0, None), (1, 2.0, 7.0), (2, 3.0, None), (3, 2.0, None)]
    assert held(root) == want
    attempts = jobs.copy_months(spark, root, archive, months.withColumn("attempt_no", F.lit(1)), NOW)
    assert [r.success for r in attempts.collect()] == [True] and held(archive) == want
    with pytest.raises(ValueError):
        store.declare_columns(spark, root, {"buyVolume": "string"})


def test_old_files_are_imported_once(spark, scratch):
    ns = lambda *minutes: [int((T0 + dt.timedelta(minutes=m)).timestamp()) * 10**9 + 5 for m in minutes]
    files = {
        "A/x/2024/01/A_x_202401.parquet": {"ticker": ["007"] * 4, "exchange": ["b/c"] * 4, "timestamp": pa.array(ns(3, 1, 1, 2), pa.timestamp("ns", "UTC")), "close": [3.0, 1.0, 1.5, 2.0]},
        # A misfiled bar of the month before, whole numbers as prices, and times in milliseconds without a zone.
        "A/x/2024/02/A_x_202402.parquet": {"ticker": ["007"] * 2, "exchange": ["b/c"] * 2, "timestamp": pa.array([T0.replace(tzinfo=None), dt.datetime(2024, 2, 1)], pa.timestamp("ms")), "close": [9, 8], "tradesDone": [1.0, 2.0]},
    }
    for name, columns in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/old/{name}"))
        pq.write_table(pa.table(columns), f"{scratch}/old/{name}")
    before = {f: os.stat(f"{scratch}/old/{f}").st_mtime_ns for f in files}
    held = []
    for _ in range(2):
        report = jobs.import_positional_store(spark, f"{scratch}/old", f"{scratch}/new")
        got = {(r.ticker, r.exchange, r.year, r.month): (r.bars, r.rows_read, r.source_files) for r in report.collect()}
        assert got == {("007", "b/c", 2024, 1): (4, 5, 2), ("007", "b/c", 2024, 2): (1, 1, 1)}
        held.append(sorted((r.timestamp, r.close, r.tradesDone or 0) for r in store.read_store(spark, f"{scratch}/new").collect()))
    assert held[0] == held[1] and [c for _, c, _ in held[0]] == [9.0, 1.5, 2.0, 3.0, 8.0]
    for path in glob.glob(f"{scratch}/new/**/*.parquet", recursive=True):
        times = pq.ParquetFile(path).read(["timestamp"]).column(0).to_pylist()
        assert times == sorted(times)
    assert before == {f: os.stat(f"{scratch}/old/{f}").st_mtime_ns for f in files}


def test_months_of_a_year_are_written_together_and_replaced_later(spark, scratch):
    root = f"{scratch}/store"
    rows = [("A", "x", 2024, m, dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc), float(m)) for m in range(1, 13)]
    bars = spark.createDataFrame(rows, "ticker string, exchange string, year int, month int, timestamp timestamp, close double")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        store.declare_columns(spark, root, {"side": "string"})  # lies at the root before the first month does
        store.write_months(bars, root)
        tasks = {os.path.basename(p).split("-")[1] for p in glob.glob(f"{root}/ticker=A/**/*.parquet", recursive=True)}
        store.write_months(bars.where("month = 2").withColumn("close", F.lit(20.0)), root)
    finally:
        spark.conf.set(coalesce, before)
    assert len(tasks) == 1
    held = {r["month"]: r["close"] for r in store.read_store(spark, root).collect()}
    assert held == {m: 20.0 if m == 2 else float(m) for m in range(1, 13)}
    assert store.extra_columns(spark, root) == {"side": "string"}


def _one_bar_each(spark, series):
    at = F.lit("2024-03-01 00:00:00").cast("timestamp")
    names = spark.range(series).select(F.format_string("S%04d", "id").alias("ticker"), F.lit("x").alias("exchange"))
    return names.select("*", F.lit(2024).alias("year"), F.lit(3).alias("month"), at.alias("timestamp"), F.lit(1.0).alias("close"))


def test_listing_a_store_takes_no_task_per_series(spark, scratch):
    root = f"{scratch}/store"
    most = 4 * spark.sparkContext.defaultParallelism
    jobs.upsert_bars(spark, root, _one_bar_each(spark, most + 40))
    spark.sparkContext.setJobGroup(root, "list the store")
    try:
        held = store.read_store(spark, root)
        tracker = spark.sparkContext.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup(root) for s in tracker.getJobInfo(job).stageIds]
        tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext.setLocalProperty("spark.job.description", None)
    assert tasks and max(tasks) <= most
    assert held.count() == most + 40


def test_month_files_have_no_checksum_file_but_damage_is_found(spark, scratch):
    root = f"{scratch}/store"
    parsed = bar_ops.parse_landings(landed(spark, [(1, "A", "x", [bar(i, float(i * i)) for i in range(500)])]))
    for _ in range(2):  # into the empty store, then in place of the month
        jobs.upsert_bars(spark, root, bar_ops.accepted_bars(parsed))
        assert not glob.glob(f"{root}/ticker=*/**/.*.crc", recursive=True)
    assert store.read_store(spark, root).count() == 500
    (path,) = glob.glob(f"{root}/**/*.parquet", recursive=True)
    column = pq.ParquetFile(path).metadata.row_group(0).column(4)
    # Deliberately damaged for the test: one byte inside the closing prices.
    with open(path, "r+b") as f:
        f.seek(column.data_page_offset + column.total_compressed_size // 2)
        byte = f.read(1)[0]
        f.seek(-1, os.SEEK_CUR)
        f.write(bytes([byte ^ 1]))
    with pytest.raises(Exception, match="(?i)checksum|crc"):
        store.read_store(spark, root).agg(F.sum("close")).collect()


def test_only_months_that_the_store_holds_are_replaced(spark, scratch, monkeypatch):
    root = f"{scratch}/store"
    kind = "ticker string, exchange string, year int, month int, timestamp timestamp, close double, request_id bigint"

    def batch(request, months):
        rows = [(t, "x", 2024, m, dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc), float(request), request) for t, m in months]
        return spark.createDataFrame(rows, kind)

    jobs.upsert_bars(spark, root, batch(1, [("A/b=c", 1), ("A/b=c", 2)]))
    replaced, write = [], store.write_partitions

    def watched(rows, *args, **kwargs):
        replaced.extend((r["ticker"], r["month"]) for r in rows.select("ticker", "month").distinct().collect())
        write(rows, *args, **kwargs)

    monkeypatch.setattr(store, "write_partitions", watched)
    jobs.upsert_bars(spark, root, batch(2, [("A/b=c", 2), ("A/b=c", 3), ("", 1)]))
    assert replaced == [("A/b=c", 2)]
    held = sorted((r["ticker"], r["month"], r["close"]) for r in store.read_store(spark, root).collect())
    assert held == [("", 1, 2.0), ("A/b=c", 1, 1.0), ("A/b=c", 2, 2.0), ("A/b=c", 3, 2.0)]


def test_added_months_lose_no_row(spark, scratch):
    root = f"{scratch}/store"
    at = F.timestamp_seconds(F.lit(1704067200) + F.col("id") * 60)
    names = F.explode(F.array(F.lit(None).cast("string"), F.lit(""), F.lit("A"))).alias("ticker")
    bars = spark.range(50_000).select(names, F.lit("x").alias("exchange"), at.alias("timestamp"), F.col("id").cast("double").alias("close"))
    store.write_months(bar_ops.assign_month(bars), root)
    found = store.read_store(spark, root).groupBy("ticker", "month").agg(F.count("*"), F.sum("close")).collect()
    first, rest = 44_640, 5_360  # the minutes of January, and those after it
    low = float(first * (first - 1) // 2)
    high = float(50_000 * 49_999 // 2) - low
    assert {tuple(r) for r in found} == {
        ("", 1, 2 * first, 2 * low), ("", 2, 2 * rest, 2 * high), ("A", 1, first, low), ("A", 2, rest, high)
    }
