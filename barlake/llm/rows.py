"""Helpers the text operators share: work tables, and choosing rows of a table by their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlake.session import run_folder

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    The files outlive any executor, so a lost executor never forces the upstream work to run again. The
    shuffle files of that work are dropped as soon as it is written.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def text_hash(text: str = "text") -> Column:
    """A 64-bit hash of the text, which with the document id names a row; NULL counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` named by ``chosen`` (``doc_id``, ``text_hash``), with the columns of ``docs``.

    Of rows that repeat both the id and the text, one stays.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_hash().alias("key"))
    names = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_hash").alias("chosen_key"))
    joined = keyed.join(names, F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("key") == F.col("chosen_key")))
    first = Window.partitionBy("chosen_id", "chosen_key").orderBy("chosen_key")
    return joined.withColumn("nth", F.row_number().over(first)).where("nth = 1").select("doc.*")

