"""Keep the progress ledger current from two feeds: landed replies and archive attempts.

An attempt counts only when it came after the replies that its month now rests on. Either feed may be ahead of the other, so
both are logged, and each micro-batch works out the rows of its own months from the logs and the ledger as it was at the
start. The result then depends neither on the order of arrival nor on how the feeds were split into batches. Only these
rows are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators import bars as bar_ops
from barlake.operators import ledger
from barlake.plans import jobs
from barlake.schemas import ATTEMPT_SCHEMA, LANDED_SCHEMA, MONTH_KEY, PROGRESS_COLUMNS, PROGRESS_SCHEMA
from barlake.session import prepare
from barlake.sources import store
from barlake.sources.tables import MERGE_AFTER, read_version, versions, write_changes, write_version
from barlake.streaming.deliveries import Deliveries


def month_rows(start: DataFrame, counts: DataFrame, attempts: DataFrame, now: dt.datetime) -> DataFrame:
    """Ledger rows from the ledger at the ``start``, the ``counts`` that replies delivered since, and all archive attempts.

    A month with deliveries begins anew, and only attempts after its latest landing count. Any other month keeps its row
    and has all its attempts applied.
    """
    fresh = ledger.fresh_progress(counts, None, now)
    kept = start.select(*PROGRESS_COLUMNS).join(fresh.select(*MONTH_KEY), MONTH_KEY, "left_anti")
    since = counts.groupBy(*MONTH_KEY).agg(F.max("landed_at").alias("_since"))
    counted = attempts.join(since, MONTH_KEY, "left").where("_since is null or attempted_at > _since").drop("_since")
    return ledger.apply_attempts(kept.unionByName(fresh), counted)


def ledger_batch(batch: DataFrame, batch_id: int, *, ledger_path: str, log_path: str, now: dt.datetime, merge_after: int = MERGE_AFTER) -> None:
    """Bring the ledger up to date with one micro-batch of both feeds."""
    spark = batch.sparkSession
    prepare(spark)
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    log = Deliveries(spark, log_path, f"{query}-{batch_id}")
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        landed = batch.where("request_id is not null").select("request_id", "ticker", "exchange", "body", "landed_at")
        parsed = jobs.materialize(bar_ops.parse_landings(landed))
        current, taken_back = log.current(landed, parsed)
        current = jobs.materialize(current)
        counts = jobs.materialize(ledger.batch_month_counts(bar_ops.accepted_bars(current)))
        log.record_landings(current, counts)
        tried = batch.where("attempt_no is not null")
        log.record_attempts(tried)
        months = store.month_set(counts.select(*MONTH_KEY).union(taken_back.select(*MONTH_KEY)).union(tried.select(*MONTH_KEY)))
    finally:
        batch.unpersist()
    if months.isEmpty():
        return
    start = read_version(spark, f"{log_path}/start", PROGRESS_SCHEMA).join(months, MONTH_KEY, "left_semi")
    rows = jobs.materialize(month_rows(start, log.month_counts(months), log.attempts(months), now))
    # A month that only a withdrawn reply had brought into the ledger leaves it again.
    gone = taken_back.join(rows, MONTH_KEY, "left_anti")
    write_changes(rows, ledger_path, MONTH_KEY, removed=gone, merge_after=merge_after)


def ledger_stream(
    spark: SparkSession,
    landing: str,
    attempts: str,
    checkpoint: str,
    *,
    ledger_path: str,
    log_path: str,
    now: dt.datetime,
    max_files_per_trigger: int | None = None,
    merge_after: int = MERGE_AFTER,
) -> StreamingQuery:
    """Start the stream over the Parquet files of landed replies and of archive attempts.

    ``log_path`` belongs to the ledger: every such stream over it must name the same folder. It also keeps the ledger as it was
    when the first one began.
    """
    prepare(spark)
    if not any(done for _, done in versions(spark, f"{log_path}/start")):
        write_version(read_version(spark, ledger_path, PROGRESS_SCHEMA, MONTH_KEY), f"{log_path}/start")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    replies, tries = reader.schema(LANDED_SCHEMA).parquet(landing), reader.schema(ATTEMPT_SCHEMA).parquet(attempts)

    def run(batch: DataFrame, batch_id: int) -> None:
        ledger_batch(batch, batch_id, ledger_path=ledger_path, log_path=log_path, now=now, merge_after=merge_after)

    feeds = replies.unionByName(tries, allowMissingColumns=True)
    return feeds.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
