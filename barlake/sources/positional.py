"""Stores of an older layout: one named Parquet file per series and month, in ``ticker/exchange/YYYY/MM`` folders."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barlake.schemas import MEASURES

#: Files that a task holds at once; each has at most a month of minutes, repeats aside.
FILES_AT_ONCE = 16
_KINDS = {"ticker": pa.string(), "exchange": pa.string(), "timestamp": pa.timestamp("us", "UTC")}
_KINDS |= dict.fromkeys(MEASURES, pa.float64()) | {"tradesDone": pa.int64()}


def _bars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of whole files in the store's types; times of any unit become microseconds, and absent columns NULL."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            held = pq.ParquetFile(io.BytesIO(content.as_py())).read()
            columns = [held.column(c).cast(k, safe=False) if c in held.column_names else pa.nulls(len(held), k) for c, k in _KINDS.items()]
            source = pa.repeat(path, len(held))
            yield from pa.table([*columns, source], [*_KINDS, "source_file"]).combine_chunks().to_batches()


def read_positional_store(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the old files under ``root``, with the file that each one came from.

    Series come from the rows, not from the path. Spark itself rejects the nanosecond times that other tools write, so
    whole files are decoded in the tasks, a few at a time.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    types = ["ticker string", "exchange string", "timestamp timestamp", *(f"{c} double" for c in MEASURES), "tradesDone long"]
    return files.select("path", "content").mapInArrow(_bars, ", ".join([*types, "source_file string"]))
