"""Control tables written as changes, and the ledger kept from streams of replies and archive attempts."""

import datetime as dt
import json
import os

import pytest

from barlake.schemas import ATTEMPT_SCHEMA, LANDED_SCHEMA, MONTH_KEY, PROGRESS_SCHEMA
from barlake.sources.tables import read_version, versions, write_changes, write_version
from barlake.streaming.ledger_stream import ledger_stream

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 1, 15, tzinfo=UTC)
TABLE = "id int, text string"


def held(spark, path):
    return {r["id"]: r["text"] for r in read_version(spark, path, TABLE, ["id"]).collect()}


def test_changes_replace_and_remove_rows(spark, scratch):
    path = f"{scratch}/table"
    write_version(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], TABLE), path)
    write_changes(spark.createDataFrame([(2, "B"), (4, "d")], TABLE), path, ["id"])
    write_changes(spark.createDataFrame([(2, None)], TABLE), path, ["id"], removed=spark.createDataFrame([(3,), (9,)], "id int"))
    assert held(spark, path) == {1: "a", 2: None, 4: "d"}
    assert spark.read.parquet(f"{path}/c00000002").count() == 2  # only the changed rows were written
    with pytest.raises(ValueError):
        read_version(spark, path, TABLE)


def test_a_stopped_merge_of_changes_loses_nothing(spark, scratch):
    path = f"{scratch}/table"
    write_version(spark.createDataFrame([(1, "a")], TABLE), path)
    write_changes(spark.createDataFrame([(2, "b")], TABLE), path, ["id"])
    write_version(spark.createDataFrame([(5, "half")], TABLE), path)
    os.rename(f"{path}/v00000003/_SUCCESS", f"{path}/v00000003/_unfinished")
    assert held(spark, path) == {1: "a", 2: "b"}
    write_changes(spark.createDataFrame([(3, "c")], TABLE), path, ["id"], merge_after=2)
    assert versions(spark, path)[-1] == (5, True) and held(spark, path) == {1: "a", 2: "b", 3: "c"}


def day(n):
    return dt.datetime(2024, 6, n, tzinfo=UTC)


def reply(*months):
    # A vendor reply made up for the test.
    return json.dumps([{"ticker": "x", "priceData": [{"date": f"2024-{m:02d}-01T00:00:00Z", "close": 1.0} for m in months]}])


REPLIES = [
    (1, "A", "x", reply(1, 1, 2), day(5)),
    (2, "A", "x", reply(2, 3), day(6)),
    (2, "A", "x", reply(2), day(8)),  # takes month 3 back
    (3, "B", "x", "busy", day(5)),
]
ATTEMPTS = [
    ("A", "x", 2024, 1, 1, False, "full", day(4)),  # copied older data
    ("A", "x", 2024, 1, 1, True, None, day(9)),
    ("A", "x", 2024, 1, 1, True, None, day(9)),  # the same attempt once more
    ("A", "x", 2024, 2, 1, True, None, day(7)),  # before the latest reply of its month
    ("A", "x", 2024, 3, 1, True, None, day(9)),  # no such month in the end
    ("B", "x", 2024, 1, 2, False, "full", day(1)),  # not touched: all its attempts count
]
WANT = {
    ("A", 1): (2, True, 1, None),
    ("A", 2): (1, False, 0, None),
    ("B", 1): (7, False, 2, "full"),
}


@pytest.mark.parametrize("attempts_first", [True, False])
def test_ledger_does_not_depend_on_the_order_of_the_feeds(spark, scratch, attempts_first):
    path, landing, tries = f"{scratch}/ledger", f"{scratch}/landing", f"{scratch}/attempts"
    start = [("B", "x", 2024, 1, None, False, 7, None, None, None, False, 1, None, None, None, None)]
    write_version(spark.createDataFrame(start, PROGRESS_SCHEMA), path)

    def land(rows, schema, folder):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)

    def run():
        ledger_stream(
            spark, landing, tries, f"{scratch}/checkpoint", ledger_path=path, log_path=f"{scratch}/log", now=NOW, merge_after=2
        ).awaitTermination()

    early, late = (REPLIES[:1], REPLIES[1:]) if attempts_first else (REPLIES[1:], REPLIES[:1])
    land(early, LANDED_SCHEMA, landing)
    land(ATTEMPTS if attempts_first else ATTEMPTS[:1], ATTEMPT_SCHEMA, tries)
    run()
    land(late, LANDED_SCHEMA, landing)
    land(ATTEMPTS[1:], ATTEMPT_SCHEMA, tries)
    if not attempts_first:
        land(ATTEMPTS[:1], ATTEMPT_SCHEMA, tries)
    run()
    got = read_version(spark, path, PROGRESS_SCHEMA, MONTH_KEY).collect()
    assert {(r["ticker"], r["month"]): (r["records_count"], r["archived"], r["archive_attempts"], r["archive_error"]) for r in got} == WANT
