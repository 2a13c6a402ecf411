"""Count the tokens of each document in flat token files, which hold ids one after another and no index.

Files are cut into blocks that tasks search for the id that ends a document. A document that spans blocks
is stitched together from a running maximum over one row per block: the last end before the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlake.llm.rows import materialise

#: Bytes that a task reads and searches at once.
BLOCK = 16 << 20


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Spark writes local ones with a single slash."""
    return fs.FileSystem.from_uri("file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def document_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """One row per document of the ``.bin`` files in a folder: ``file``, ``document`` (from 0), ``start`` and ``n_tokens``.

    Ids are little-endian, ``width`` bytes each; ``end_id`` closes a document and counts as one of its tokens.
    Tokens after the last end form a document of their own. Bytes after the last whole id are passed over. An
    empty file has no documents.
    """
    if block % width:
        raise ValueError("a block must hold whole ids")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder)
    files = files.select(F.col("path").alias("file"), (F.col("length") - F.col("length") % width).alias("size")).where("size > 0")
    blocks = files.select("file", "size", F.explode(F.expr(f"sequence(0L, (size - 1) div {block})")).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, number in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = open_store(file)
                with store.open_input_file(name) as stream:
                    held = stream.read_at(min(block, size - number * block), number * block)
                ends = np.flatnonzero(np.frombuffer(held, f"<u{width}") == end_id) + number * block // width + 1
                if (number + 1) * block >= size and (not len(ends) or ends[-1] < size // width):
                    ends = np.append(ends, size // width)
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([number]), pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "ends"])

    found = blocks.repartition("file", "block").mapInArrow(search, "file string, block long, ends array<long>")
    found = materialise(found, "document-ends")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    scan = scan.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("open"))
    scan = materialise(scan, "block-starts")
    ends = found.join(scan, ["file", "block"]).select("file", "before", "open", "ends", F.posexplode("ends").alias("nth", "stop"))
    start = F.when(F.col("nth") == 0, F.col("open")).otherwise(F.expr("get(ends, nth - 1)"))
    return ends.select("file", (F.col("before") + F.col("nth")).alias("document"), start.alias("start"), (F.col("stop") - start).alias("n_tokens"))
