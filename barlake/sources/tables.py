"""Named Parquet tables in one folder, plain table writes, and control tables kept in versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Changes of a control table after which it is written in full again.
MERGE_AFTER = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet."""
    df.write.mode(mode).parquet(path)


def versions(spark: SparkSession, path: str, letter: str = "v") -> list[tuple[int, bool]]:
    """Number of each version under ``path`` and whether its write was completed, oldest first.

    With the letter ``c``, the same of the changes between versions.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [s.getPath().getName() for s in files.listStatus(folder)]
    return sorted(
        (int(n[1:]), files.exists(hadoop.Path(f"{path}/{n}/_SUCCESS")))
        for n in names
        if n[:1] == letter and n[1:].isdigit()
    )


def _next_number(spark: SparkSession, path: str) -> int:
    return 1 + max((n for letter in "vc" for n, _ in versions(spark, path, letter)), default=0)


def write_version(df: DataFrame, path: str) -> None:
    """Write ``df`` as the newest version of the control table at ``path``.

    Earlier versions stay, so a stopped write loses nothing: readers go on with the last complete one.
    ``df`` may be computed from the table itself.
    """
    df.write.parquet(f"{path}/v{_next_number(df.sparkSession, path):08d}")


def write_changes(rows: DataFrame, path: str, key: list[str], *, removed: DataFrame | None = None, merge_after: int = MERGE_AFTER) -> None:
    """Put ``rows`` in the place of the table's rows with the same ``key``, writing only them; keys in ``removed`` go.

    After ``merge_after`` changes a full version is written, so that readers never have many to merge. When that is
    stopped, they go on with the changes. Writing the same changes again alters nothing.
    """
    spark = rows.sparkSession
    number = _next_number(spark, path)
    marked = rows.withColumn("_removed", F.lit(False))
    if removed is not None:
        gone = removed.select(*key, F.lit(True).alias("_removed"))
        marked = marked.unionByName(gone, allowMissingColumns=True)
    marked.withColumn("_change", F.lit(number)).write.parquet(f"{path}/c{number:08d}")
    if len(_later_changes(spark, path)) >= merge_after:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        write_version(read_version(spark, path, columns, key), path)


def _last_version(spark: SparkSession, path: str) -> int:
    return max((n for n, done in versions(spark, path) if done), default=0)


def _later_changes(spark: SparkSession, path: str) -> list[int]:
    last = _last_version(spark, path)
    return [n for n, done in versions(spark, path, "c") if done and n > last]


def read_version(spark: SparkSession, path: str, schema: str, key: list[str] | None = None) -> DataFrame:
    """The last complete version of a control table with all later changes; empty when nothing was ever completed.

    ``key`` names the columns that tell its rows apart; only a table that :func:`write_changes` writes to needs it.
    """
    last, later = _last_version(spark, path), _later_changes(spark, path)
    base = spark.read.schema(schema).parquet(f"{path}/v{last:08d}") if last else spark.createDataFrame([], schema)
    if not later:
        return base
    if not key:
        raise ValueError(f"{path} holds changes, which can only be read with the table's key")
    changes = spark.read.schema(f"{schema}, _removed boolean, _change int").parquet(*[f"{path}/c{n:08d}" for n in later])
    others = [c for c in base.columns if c not in key]
    newest = changes.groupBy(*key).agg(F.max_by(F.struct(*others, "_removed"), "_change").alias("_row")).select(*key, "_row.*")
    kept = base.join(newest.select(*key), key, "left_anti")
    return kept.unionByName(newest.where("not _removed").drop("_removed")).select(*base.columns)
