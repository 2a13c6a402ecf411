"""Landing-folder reader, store file listing, and the archive job."""

import datetime as dt
import json
import os
from urllib.parse import quote

from pyspark.sql import functions as F

from barlake.plans import jobs
from barlake.schemas import PROGRESS_SCHEMA
from barlake.sources import store
from barlake.sources.landing import read_payloads
from barlake.sources.tables import read_version

NOW = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)
OLD = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def reply(day):
    # A vendor reply made up for the test.
    return json.dumps([{"ticker": "x", "priceData": [{"date": f"2024-01-{day:02d}T00:00:00Z", "close": 1.0}]}])


def land(folder, rid, ticker, exchange, text):
    path = os.path.join(folder, f"request_id={rid}", f"ticker={quote(ticker, safe='')}", f"exchange={exchange}")
    os.makedirs(path)
    with open(os.path.join(path, "reply.json"), "w") as f:
        f.write(text)


def test_landing_folder_feeds_the_ingest(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, 1, "BTC/USD", "x", reply(1) + "\n")
    land(landing, 2, "007", "y", '{"error": "rate limited", "status_code": 429}')
    rows = {r["request_id"]: r for r in read_payloads(spark, landing).collect()}
    assert rows[1]["ticker"] == "BTC/USD" and rows[2]["ticker"] == "007"
    assert rows[2]["body"].startswith('{"error"')
    root = f"{scratch}/store"
    res = jobs.ingest(spark, root, read_payloads(spark, landing), NOW)
    assert [tuple(r) for r in res.months.collect()] == [("BTC/USD", "x", 2024, 1)]
    files = store.list_store_files(spark, root).collect()
    assert len(files) == 1 and files[0]["length"] > 0 and files[0]["path"].endswith(".parquet")


def progress(spark, rows):
    full = [
        (t, e, y, m, dt.date(2024, 1, 1), False, 1, 1, f"data/{t}/{e}/{y}/{m:02d}/{t}_{e}_{y}{m:02d}.parquet",
         None, a, n, None, None, OLD, OLD)
        for t, e, y, m, a, n in rows
    ]
    return spark.createDataFrame(full, PROGRESS_SCHEMA)


def assets(spark, rows):
    return spark.createDataFrame(
        [(t, e, a, 24, OLD, None) for t, e, a in rows],
        "ticker string, exchange string, is_active boolean, fetch_frequency_hours int, created_at timestamp, updated_at timestamp",
    )


def test_archive_pending_copies_due_months_once(spark, scratch):
    root, archive = f"{scratch}/store", f"{scratch}/archive"
    landed = spark.createDataFrame(
        [(1, "A", "x", reply(3), OLD)],
        "request_id bigint, ticker string, exchange string, body string, landed_at timestamp",
    )
    jobs.ingest(spark, root, landed, NOW)
    p = progress(spark, [
        ("A", "x", 2024, 1, False, 0),   # due, stored
        ("A", "x", 2024, 2, None, 2),    # due, nothing stored: a failed attempt
        ("A", "x", 2025, 1, False, 0),   # too young
        ("B", "x", 2024, 1, False, 0),   # inactive series
    ])
    reg = assets(spark, [("A", "x", True), ("B", "x", False)])
    result = jobs.archive_pending(spark, root, archive, p, reg, NOW, ledger_path=f"{scratch}/ledger")
    assert result.archived == 1
    assert result.failures == "data/A/x/2024/02/A_x_202402.parquet: The store holds no month at data/A/x/2024/02/A_x_202402.parquet"
    out = {r["month"]: r for r in result.outcomes.collect()}
    assert (out[1]["success"], out[1]["archive_attempts"], out[1]["copied_rows"]) == (True, 1, 1)
    assert (out[2]["success"], out[2]["archive_attempts"], out[2]["copied_rows"]) == (False, 3, 0)
    assert store.read_store(spark, archive).count() == 1
    ledger = {(r["ticker"], r["month"], r["year"]): r for r in read_version(spark, f"{scratch}/ledger", PROGRESS_SCHEMA).collect()}
    assert ledger[("A", 1, 2024)]["archived"] is True and ledger[("A", 1, 2025)]["archive_attempts"] == 0

    # Archived months are no longer pending; the failed month hit the limit; nothing is due.
    again = jobs.archive_pending(spark, root, f"{scratch}/archive2", read_version(spark, f"{scratch}/ledger", PROGRESS_SCHEMA), reg, NOW)
    assert (again.archived, again.failures, again.outcomes) == (0, "", None)
    assert not os.path.exists(f"{scratch}/archive2")


def test_copy_replaces_an_earlier_copy(spark, scratch):
    root, archive = f"{scratch}/store", f"{scratch}/archive"
    landed = spark.createDataFrame(
        [(1, "A", "x", reply(3), OLD)],
        "request_id bigint, ticker string, exchange string, body string, landed_at timestamp",
    )
    jobs.ingest(spark, root, landed, NOW)
    months = spark.createDataFrame([("A", "x", 2024, 1, 1)], "ticker string, exchange string, year int, month int, attempt_no int")
    jobs.copy_months(spark, root, archive, months, NOW).collect()
    later = landed.withColumn("request_id", F.lit(2).cast("bigint")).withColumn("body", F.lit(reply(4)))
    jobs.ingest(spark, root, later, NOW)
    att = jobs.copy_months(spark, root, archive, months, NOW).first()
    assert att["success"] and att["copied_rows"] == 2
    assert store.read_store(spark, archive).count() == 2
