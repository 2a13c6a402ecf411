"""Streaming jobs equal their batch counterparts, across stops, restarts and replays."""

import datetime as dt
import json
import os

import pytest

from barlake.operators.resample import resample_bars
from barlake.plans import jobs
from barlake.schemas import TICK_SCHEMA
from barlake.sources import store
from barlake.streaming import resample_stream as rs

NOW = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2024, 1, 31, 23, 58, tzinfo=dt.timezone.utc)


def reply(minutes, close):
    # A vendor reply made up for the test.
    bars = [
        {"date": (T0 + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%SZ"), "close": close + m}
        for m in minutes
    ]
    return json.dumps([{"ticker": "x", "priceData": bars}])


LANDINGS = [
    [(1, "A", "x", reply([0, 1, 2], 10.0), T0), (2, "A", "x", reply([1, 2, 3], 20.0), T0)],
    [(3, "A", "x", "<html>busy</html>", T0), (4, "B", "y", reply([0], 5.0), T0)],
    # Lands late, with an older request id: it must not replace request 2's bars.
    [(0, "A", "x", reply([2, 3, 4], 30.0), T0 + dt.timedelta(days=3))],
]


def rows(spark, root):
    return sorted(tuple(r) for r in store.read_store(spark, root).select(
        "ticker", "exchange", "year", "month", "timestamp", "close").collect())


def landing_orders():
    """Replies of three requests over two months; requests 2 and 3 land again, with other bars, with none, and with a broken reply."""
    later = [T0 + dt.timedelta(hours=h) for h in range(6)]
    landings = [
        (1, "A", "x", reply([0, 1, 2], 10.0), later[0]),
        (2, "A", "x", reply([1, 2, 3], 20.0), later[0]),
        (2, "A", "x", reply([2], 25.0), later[2]),
        (3, "A", "x", reply([0, 5], 30.0), later[1]),
        (3, "A", "x", "<html>busy</html>", later[3]),
        (4, "B", "y", reply([1], 40.0), later[0]),
        (4, "B", "y", "[]", later[0]),
        (5, "A", "x", reply([4], 50.0), later[4]),
    ]
    yield [landings[:2], landings[2:4], landings[4:]]
    yield [landings[4:], landings[2:4], landings[:2]]


def tick(i, minute, second, price, recv_delay_s=0):
    ts = T0 + dt.timedelta(minutes=minute, seconds=second)
    return (i, "A", "x", ts, price, 1.0 + i, "buy", ts + dt.timedelta(seconds=recv_delay_s))


def test_resample_stream_equals_batch(spark, scratch):
    # Trades made up for the test: a replay in a later file, a trade received two days late,
    # a trade without a price, and a tie on trade time.
    files = [
        [tick(1, 0, 0, 10.0), tick(2, 0, 30, 11.0), tick(3, 1, 0, 12.0), tick(4, 1, 0, 9.0)],
        [tick(2, 0, 30, 11.0, 5), tick(5, 3, 0, None), tick(6, 2, 10, 13.0)],
        [tick(7, 0, 10, 8.0, 172800), tick(8, 2, 59, 14.0)],
    ]
    landing = f"{scratch}/ticks"
    for f in files:
        spark.createDataFrame(f, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    root = f"{scratch}/bars"
    q = rs.resample_stream(spark, landing, root, f"{scratch}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    streamed = sorted(tuple(r) for r in rs.read_bars(spark, root).collect())
    everything = spark.createDataFrame([t for f in files for t in f], TICK_SCHEMA)
    batch = sorted(tuple(r) for r in resample_bars(everything).collect())
    assert streamed == batch
    assert len(batch) == 3

    # Restarting on the same checkpoint with nothing new changes nothing.
    q = rs.resample_stream(spark, landing, root, f"{scratch}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    assert sorted(tuple(r) for r in rs.read_bars(spark, root).collect()) == batch
