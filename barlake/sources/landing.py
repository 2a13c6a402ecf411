"""Landed vendor replies.

An outside fetcher lands one reply per request. The same request may land more than once; only its
latest landing counts (latest ``landed_at``, then the greatest body text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barlake.schemas import LANDED_SCHEMA, SERIES


def latest_landings(landed: DataFrame) -> DataFrame:
    """One row per ``request_id``: its latest landing.

    The only shuffle is on ``request_id``, and ``WindowGroupLimit`` trims each partition to its
    top row before the exchange, so repeated landings are dropped map-side.
    """
    w = Window.partitionBy("request_id").orderBy(F.col("landed_at").desc(), F.col("body").desc())
    return landed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed reply files, one whole file per reply.

    The landing folder is laid out as ``request_id=…/ticker=…/exchange=…/<reply file>``; each file
    becomes one row, its text in ``body`` and its modification time in ``landed_at``.
    """
    return payloads(spark.read, path)


def payloads(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """The reply files under ``path``, through a batch or a streaming reader."""
    files = (
        reader.schema("value string, request_id bigint, ticker string, exchange string")
        .text(path, wholetext=True)
        .withColumn("landed_at", F.col("_metadata.file_modification_time"))
    )
    # An empty name comes back as NULL from a folder.
    series = [F.coalesce(c, F.lit("")).alias(c) for c in SERIES]
    return files.select("request_id", *series, F.col("value").alias("body"), "landed_at")


def read_landed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read landed replies kept as a Parquet table with the declared schema."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)
