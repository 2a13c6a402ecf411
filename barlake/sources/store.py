"""The bar store: Parquet partitioned by ``ticker / exchange / year / month``.

Each month folder holds the bars of one series-month, sorted by time. Writes use dynamic partition
overwrite, so a job replaces exactly the months it writes and leaves every other month as it was.
Reads always pass the schema: partition inference would turn a ticker such as ``007`` into a
number.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.schemas import MONTH_KEY, STORE_SCHEMA
from barlake.session import run_folder
from barlake.sources.tables import read_version, versions, write_version

MONTH_SCHEMA = "ticker string, exchange string, year int, month int"
#: What one task writes together: the months of a year share their folders, so each folder is made once.
WRITE_KEY = ["ticker", "exchange", "year"]
#: Months on a local or mounted disk are written without a checksum file each: without Hadoop's native library, every file means
#: several started processes, which take longer than the bars. Parquet pages hold their own checksums, verified on reading.
LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
VERIFY_PAGES = "parquet.page.verify-checksum.enabled"


def extra_columns(spark: SparkSession, root: str) -> dict[str, str]:
    """Columns beyond the usual ones that the store at ``root`` keeps, with their types."""
    path = f"{root}/_columns"
    if not versions(spark, path):
        return {}
    return {r["name"]: r["kind"] for r in read_version(spark, path, "name string, kind string").collect()}


def declare_columns(spark: SparkSession, root: str, columns: dict[str, str]) -> None:
    """Make the store keep further bar columns; months written before hold NULL there.

    The declaration lies next to the months, so every later write keeps the columns, even if its bars lack them.
    """
    known = extra_columns(spark, root)
    usual = dict(f.strip().split(" ", 1) for f in STORE_SCHEMA.split(","))
    changed = [c for c, kind in columns.items() if (known | usual).get(c, kind) != kind]
    if changed:
        raise ValueError(f"the store keeps other types for {', '.join(changed)}")
    new = {c: kind for c, kind in columns.items() if c not in known | usual}
    if new:
        rows = spark.createDataFrame(list((known | new).items()), "name string, kind string")
        write_version(rows, f"{root}/_columns")


def _schema(spark: SparkSession, root: str) -> str:
    return ", ".join([*(f"`{c}` {kind}" for c, kind in extra_columns(spark, root).items()), STORE_SCHEMA])


def empty_store(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STORE_SCHEMA)


def _files(spark: SparkSession, root: str) -> DataFrame | None:
    """The store's files as written, or None when there is no folder at ``root``."""
    try:
        return spark.read.schema(_schema(spark, root)).option("basePath", root).option(VERIFY_PAGES, "true").parquet(root)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """All stored bars with their month key and provenance; an absent root is an empty store.

    A row without a time only marks a month whose bars were all taken back.
    """
    df = _files(spark, root)
    if df is None:
        return empty_store(spark)
    return df.where("timestamp is not null").withColumns(series_names())


def series_names() -> dict[str, Column]:
    """The series columns as they were written.

    Spark writes an empty partition value as its default partition and reads it back as NULL; a
    stored series is never NULL, so NULL stands for the empty string.
    """
    return {c: F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("ticker", "exchange")}


def month_set(rows: DataFrame) -> DataFrame:
    """The distinct month keys of ``rows``, written to the shared folder and read back.

    Read from files, the set has a known size, by which Spark decides whether to broadcast it.
    """
    spark = rows.sparkSession
    path = run_folder(spark, "months")
    rows.select("ticker", "exchange", F.col("year").cast("int"), F.col("month").cast("int")).distinct().write.parquet(path)
    return spark.read.schema(MONTH_SCHEMA).parquet(path)


def in_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """The rows whose month key is in ``months``.

    Over a month-partitioned table this skips other partitions twice. The calendar months go into the
    plan as literals: there are twelve a year, whatever the number of series. While ``months`` is small
    enough to broadcast, Spark also prunes by series at run time.
    """
    number = F.col("year") * 100 + F.col("month")
    calendar = months.select(number.alias("n")).distinct().where("n is not null").collect()
    wanted = number.isin([r["n"] for r in calendar])
    return rows.where(wanted).join(months.where(wanted), MONTH_KEY, "left_semi").select(*rows.columns)


def read_months(spark: SparkSession, root: str, months: DataFrame) -> DataFrame:
    """Stored rows of the given months, reading only their partitions."""
    return in_months(read_store(spark, root), months)


def missing_months(spark: SparkSession, root: str, months: DataFrame) -> DataFrame:
    """Requested month keys that hold no stored row."""
    wanted = months.select(*MONTH_KEY).distinct()
    present = read_months(spark, root, months).select(*MONTH_KEY).distinct()
    return wanted.join(present, MONTH_KEY, "left_anti")


def held_months(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the months that have a file at ``root``; the files are listed but not opened."""
    if not _holds_months(spark, root):
        return spark.createDataFrame([], MONTH_SCHEMA)
    about = "path string, modificationTime timestamp, length bigint, content binary"
    files = spark.read.format("binaryFile").schema(f"{about}, {MONTH_SCHEMA}").option("basePath", root).load(root)
    return files.select(*series_names().values(), "year", "month").distinct()


def _store_frame(bars: DataFrame, extra: dict[str, str]) -> DataFrame:
    """Project ``bars`` onto the store columns and types; absent columns become NULL."""
    types = extra | dict(f.strip().split(" ", 1) for f in STORE_SCHEMA.split(","))
    return bars.select(
        *[
            (F.col(name) if name in bars.columns else F.lit(None)).cast(kind).alias(name)
            for name, kind in types.items()
        ]
    )


def _holds_months(spark: SparkSession, root: str) -> bool:
    """Whether any series folder lies at ``root``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(root)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return False
    entries = files.listStatusIterator(folder)
    while entries.hasNext():
        if entries.next().getPath().getName().startswith("ticker="):
            return True
    return False


def write_partitions(rows: DataFrame, root: str, *, new: bool = False) -> None:
    """Write ``rows`` so that each month among them replaces what ``root`` holds of it.

    Into a table without any month they are simply added, and so are ``new`` months, of which ``root`` must hold nothing:
    replacing would make their folders once more, one after another. A write that stopped half-way leaves whole months,
    which the next one replaces.
    """
    writer = rows.write.partitionBy(*MONTH_KEY).options(**LOCAL_FILES)
    if not new and _holds_months(rows.sparkSession, root):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)
    else:
        writer.mode("append").parquet(root)


def partition_namer() -> Callable[[str, object], str]:
    """A function that names the partition folder of a value as Spark does.

    It is made here so that tasks get it whole: their Python workers need not find this package.
    """
    escaped = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

    def name(column: str, value: object) -> str:
        text = "" if value is None else str(value)
        return f"{column}=" + (escaped.sub(lambda m: f"%{ord(m[0]):02X}", text) or "__HIVE_DEFAULT_PARTITION__")

    return name


def _disk_folder(spark: SparkSession, root: str) -> str | None:
    """The plain path of ``root`` when it lies on a local or mounted disk; a path without a scheme may lie elsewhere."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    place = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return place.getPath() if place.getScheme() == "file" else None


def _add_months(frame: DataFrame, place: str) -> None:
    """Write months that the disk folder ``place`` lacks, one file each, from the tasks that hold their sorted rows.

    Spark's writer would start a process for every folder and file. A file gets its name when it is whole, so a stopped write
    leaves whole months, and a task that runs twice writes the same files.
    """
    folder_of = partition_namer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, task = fs.LocalFileSystem(), TaskContext.get()
        month, out, unfinished, finished, nth = None, None, "", "", 0

        def finish() -> None:
            if out is not None:
                out.close()
                disk.move(unfinished, finished)

        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in MONTH_KEY)))
            rows = batch.select([c for c in batch.schema.names if c not in MONTH_KEY])
            starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if keys[start] != month:
                    finish()
                    month = keys[start]
                    folder = "/".join([place, *map(folder_of, MONTH_KEY, month)])
                    disk.create_dir(folder, recursive=True)
                    # Series named "" and NULL share their folders, so the name tells a task's files apart.
                    name, nth = f"part-{task.partitionId():05d}-{nth:05d}.parquet", nth + 1
                    unfinished, finished = f"{folder}/_{task.taskAttemptId()}-{name}", f"{folder}/{name}"
                    out = pq.ParquetWriter(unfinished, rows.schema, filesystem=disk, write_page_checksum=True)
                out.write_batch(rows.slice(start, end - start))
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([], pa.int64())], ["none"])

    frame.mapInArrow(write, "none long").write.format("noop").mode("overwrite").save()


def write_months(bars: DataFrame, root: str, *, presorted: bool = False, new: bool = False) -> None:
    """Replace the months present in ``bars`` with exactly those rows, each month sorted by time.

    ``bars`` carries the month key and bar values (provenance columns are optional). Each month is
    written by one task as one file. ``presorted`` states that ``bars`` is already hash-partitioned
    by series and year and sorted by ``(month key, timestamp)``, as :func:`barlake.operators.bars.
    merge_months` leaves it, so no further shuffle or sort is needed. ``new`` states that ``root`` holds none of the months.
    """
    frame = _store_frame(bars, extra_columns(bars.sparkSession, root))
    if not presorted:
        frame = frame.repartition(*WRITE_KEY).sortWithinPartitions(*MONTH_KEY, "timestamp")
    disk = _disk_folder(bars.sparkSession, root)
    if disk and (new or not _holds_months(bars.sparkSession, root)):
        _add_months(frame, disk)
    else:
        write_partitions(frame, root, new=new)


def month_file_sizes(spark: SparkSession, root: str, months: DataFrame) -> DataFrame:
    """Bytes on disk per written month: ``(month key, file_size_bytes)``.

    Only file metadata is read; no column of the files is decoded.
    """
    store = spark.read.schema(STORE_SCHEMA).option("basePath", root).parquet(root)
    files = in_months(
        store.select(
            *series_names().values(),
            "year",
            "month",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_size").alias("file_size"),
        ),
        months,
    ).distinct()
    return (
        files.groupBy(*MONTH_KEY)
        .agg(F.sum("file_size").cast("bigint").alias("file_size_bytes"))
    )


def month_stamps(spark: SparkSession, root: str) -> DataFrame:
    """A ``stamp`` per month that changes whenever the month is written again.

    It comes from the names, sizes and times of the month's files; no column of them is decoded.
    """
    df = _files(spark, root)
    if df is None:
        return spark.createDataFrame([], f"{MONTH_SCHEMA}, stamp string")
    about = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size", "file_modification_time")]
    files = df.select(*series_names().values(), "year", "month", *about).distinct()
    one = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(20,0)")
    return files.groupBy(*MONTH_KEY).agg(F.sum(one).cast("string").alias("stamp"))


def month_digests(bars: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Per month its number of ``rows`` and a ``digest`` of their content, whatever their order.

    Months with equal digests hold the same rows, each equally often. The digest adds up two 64-bit hashes of every
    row, so it is computed before the shuffle, which then carries one row per month and task. All columns that a
    store with the ``extra`` columns keeps count; NULL equals NULL only.
    """
    frame = _store_frame(bars, extra or {})
    values = sorted(c for c in frame.columns if c not in MONTH_KEY)
    held = [F.col(c).isNull() for c in values]  # the hash itself passes over NULLs
    sums = [F.sum(F.xxhash64(F.lit(salt), *held, *values).cast("decimal(20,0)")).cast("string") for salt in (1, 2)]
    return frame.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("rows"), F.concat_ws("/", *sums).alias("digest"), F.max("timestamp").alias("last_bar")
    )


def list_store_files(spark: SparkSession, root: str, pattern: str = "*.parquet") -> DataFrame:
    """Every file under ``root`` whose name matches ``pattern``, with its size in bytes.

    The file contents are never read: only ``path``, ``length`` and ``modificationTime`` are
    selected from the ``binaryFile`` source.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "length", F.col("modificationTime").alias("modified_at"))
    )
