"""Archive updates by content, and the ledger rebuilt from store and archive."""

import datetime as dt

from barlake.plans import jobs
from barlake.schemas import STORED_BAR_COLUMNS
from barlake.sources import store
from barlake.sources.tables import versions

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 1, 15, tzinfo=UTC)
SCHEMA = (
    "ticker string, exchange string, year int, month int, timestamp timestamp, open double, high double, low double, "
    "close double, volume double, volumeNotional double, tradesDone bigint"
)


def bars(spark, *rows):
    """rows: (ticker, month, minute, open, high)."""
    data = [(t, "x", 2024, m, dt.datetime(2024, m, 1, 0, i, tzinfo=UTC), o, h, 1.0, 1.0, 1.0, None, 3) for t, m, i, o, h in rows]
    return spark.createDataFrame(data, SCHEMA)


STORE = [
    ("new", 1, 0, 1.0, 2.0),
    ("same", 1, 0, 1.0, 2.0), ("same", 1, 1, 3.0, None), ("same", 1, 1, 3.0, None),
    ("repeats", 1, 0, 1.0, 2.0), ("repeats", 1, 0, 1.0, 2.0), ("repeats", 1, 1, 1.0, 2.0),
    ("null moved", 1, 0, None, 2.0),
    ("shorter", 2, 0, 1.0, 2.0),
    ("", 3, 0, 1.0, 2.0),
]
ARCHIVE = [
    ("same", 1, 1, 3.0, None), ("same", 1, 0, 1.0, 2.0), ("same", 1, 1, 3.0, None),
    ("repeats", 1, 0, 1.0, 2.0), ("repeats", 1, 1, 1.0, 2.0), ("repeats", 1, 1, 1.0, 2.0),
    ("null moved", 1, 0, 2.0, None),
    ("shorter", 2, 0, 1.0, 2.0), ("shorter", 2, 1, 1.0, 2.0),
    ("old", 1, 0, 1.0, 2.0),
]


def lay_out(spark, scratch):
    root, archive = f"{scratch}/store", f"{scratch}/archive"
    jobs.import_store(spark, bars(spark, *STORE), root)
    jobs.import_store(spark, bars(spark, *ARCHIVE), archive)
    return root, archive


def report(df):
    return {r["ticker"]: (r["store_rows"], r["archive_rows"], r["action"], r["rows_copied"]) for r in df.collect()}


def content(spark, root):
    return sorted(map(str, store.read_store(spark, root).select(*STORED_BAR_COLUMNS).collect()))


def test_update_copies_only_what_differs(spark, scratch):
    root, archive = lay_out(spark, scratch)
    assert report(jobs.update_archive(spark, root, archive)) == {
        "new": (1, 0, "copied", 1),
        "": (1, 0, "copied", 1),
        "same": (3, 3, "unchanged", 0),
        "repeats": (3, 3, "replaced", 3),
        "null moved": (1, 1, "replaced", 1),
        "shorter": (1, 2, "replaced", 1),
        "old": (0, 1, "archive_only", 0),
    }
    assert content(spark, archive) == sorted(content(spark, root) + content_of_old(spark))


def content_of_old(spark):
    return [str(r) for r in bars(spark, ("old", 1, 0, 1.0, 2.0)).select(*STORED_BAR_COLUMNS).collect()]


def test_later_updates_read_only_months_written_since(spark, scratch, monkeypatch):
    root, archive = lay_out(spark, scratch)
    jobs.update_archive(spark, root, archive)
    read = []
    digests = store.month_digests
    monkeypatch.setattr(store, "month_digests", lambda df, extra: read.append({r["ticker"] for r in df.collect()}) or digests(df, extra))
    before = content(spark, archive)
    again = report(jobs.update_archive(spark, root, archive))
    assert {k: v[2:] for k, v in again.items() if k != "old"} == {
        k: ("unchanged", 0) for k in ("new", "", "same", "repeats", "null moved", "shorter")
    }
    assert read == [set(), set()] and content(spark, archive) == before
    assert len(versions(spark, f"{archive}/_digests")) == 1

    jobs.import_store(spark, bars(spark, ("same", 1, 0, 9.0, 9.0)), root)
    third = report(jobs.update_archive(spark, root, archive))
    assert third["same"] == (1, 3, "replaced", 1) and third["new"] == (1, 1, "unchanged", 0)
    assert read[2:4] == [{"same"}, {"same"}]


def test_update_of_an_archive_that_was_never_written(spark, scratch):
    root = f"{scratch}/store"
    jobs.import_store(spark, bars(spark, ("A", 1, 0, 1.0, 2.0)), root)
    assert report(jobs.update_archive(spark, root, f"{scratch}/none")) == {"A": (1, 0, "copied", 1)}


def test_rebuilt_ledger(spark, scratch):
    root, archive = lay_out(spark, scratch)
    rebuilt = jobs.rebuild_ledger(spark, root, archive, NOW, f"{scratch}/ledger").collect()
    got = {r["ticker"]: (r["records_count"], r["archived"], r["local_file_path"]) for r in rebuilt}
    assert got["same"] == (3, True, "data/same/x/2024/01/same_x_202401.parquet")
    assert got["old"] == (1, True, None)
    assert [got[t][:2] for t in ("new", "repeats", "null moved", "shorter")] == [(1, False), (3, False), (1, False), (1, False)]
    assert {r["ticker"] for r in rebuilt if r["file_size_bytes"] is None} == {"old"}
    assert {r["last_date_collected"] for r in rebuilt if r["ticker"] == "shorter"} == {dt.date(2024, 2, 1)}
