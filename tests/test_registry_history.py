"""The registry's history: order of recording, repeats, and the state at a time."""

import datetime as dt

from barlake.operators.registry_history import state_at
from barlake.plans import jobs
from barlake.schemas import ASSET_SCHEMA, HISTORY_SCHEMA
from barlake.sources.tables import read_version, versions

CHANGES = "ticker string, exchange string, changed_at timestamp, is_active boolean"


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted((r["ticker"], r["is_active"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in df.collect())


def test_changes_in_any_order_and_repeated(spark, scratch):
    path = f"{scratch}/history"
    log = [("A", "x", day(10), True), ("A", "x", day(2), True), ("B", "x", day(3), True), ("A", "x", None, True)]
    jobs.record_registry_changes(spark, path, spark.createDataFrame(log, CHANGES))
    late = [("A", "x", day(5), False), ("A", "x", day(2), True), ("A", "x", day(5), False)]
    got = jobs.record_registry_changes(spark, path, spark.createDataFrame(late, CHANGES))
    want = [("A", False, 5, 10), ("A", True, 2, 5), ("A", True, 10, None), ("B", True, 3, None)]
    assert rows(got) == want
    again = jobs.record_registry_changes(spark, path, spark.createDataFrame(log + late, CHANGES))
    assert rows(again) == want and len(versions(spark, path)) == 2


def test_state_when_a_run_started(spark, scratch):
    log = [("A", "x", day(2), True), ("A", "x", day(5), False), ("A", "x", day(10), True)]
    history = jobs.record_registry_changes(spark, f"{scratch}/history", spark.createDataFrame(log, CHANGES))
    runs = [(1, "A", day(1)), (2, "A", day(2)), (3, "A", day(5)), (4, "A", day(9)), (5, "A", day(20)), (6, "a", day(5)), (7, "A", None)]
    events = spark.createDataFrame([(i, t, "x", at) for i, t, at in runs], "id int, ticker string, exchange string, at timestamp")
    got = {r["id"]: (r["state"], r["valid_to"] and r["valid_to"].day) for r in state_at(events, history, "at").collect()}
    assert got == {
        1: ("unregistered", None), 2: ("active", 5), 3: ("inactive", 10), 4: ("inactive", 10),
        5: ("active", None), 6: ("unregistered", None), 7: ("unregistered", None),
    }


def test_watchlist_sync_records_what_it_switched(spark, scratch):
    listed = spark.createDataFrame([("A", "x"), ("B", "x")], "ticker string, exchange string")
    assets, history = f"{scratch}/assets", f"{scratch}/history"
    for n, watchlist in ((1, listed), (2, listed.where("ticker = 'A'")), (3, listed.where("ticker = 'A'")), (4, listed)):
        jobs.sync_watchlist(
            spark, read_version(spark, assets, ASSET_SCHEMA), watchlist, day(n), assets_path=assets, history_path=history
        )
    assert rows(read_version(spark, history, HISTORY_SCHEMA)) == [
        ("A", True, 1, None), ("B", False, 2, 4), ("B", True, 1, 2), ("B", True, 4, None),
    ]
