"""Remember which ids a feed has already sent, as ranges.

Ids are mostly consecutive, so a few ranges hold them all. Ranges end at the borders of blocks of ids: a block is one row
of a control table and one group of rows in the shuffle, and neither can grow beyond the ids of a block. A batch rewrites
only the blocks it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.sources.tables import read_version, write_changes

#: Ids of one block, as a power of two.
BLOCK_BITS = 16
SEEN_SCHEMA = "block bigint, ranges array<struct<first: bigint, last: bigint>>"


def _block(number: Column) -> Column:
    return F.shiftright(number, BLOCK_BITS)


def mark(rows: DataFrame, path: str) -> DataFrame:
    """The ranges at ``path`` in the blocks of ``rows``, and the rows themselves (distinct ``id``, and the struct ``row``).

    Each line has the ``last`` id that any line before it reaches (``reached``), by which both a seen id and the end of a
    range are known.
    """
    new = rows.where("id is not null").select(_block(F.col("id")).alias("block"), F.col("id").alias("first"), F.col("id").alias("last"), "row")
    touched = new.select("block").distinct()
    seen = read_version(rows.sparkSession, path, SEEN_SCHEMA, ["block"]).join(touched, "block", "left_semi")
    lines = seen.select("block", F.inline("ranges")).unionByName(new, allowMissingColumns=True)
    # At the same first id the known range comes before the row.
    before = Window.partitionBy("block").orderBy("first", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumn("reached", F.max("last").over(before))


def unseen(marked: DataFrame) -> DataFrame:
    """The rows whose id no earlier batch has brought."""
    return marked.where("row is not null and (reached is null or reached < first)").select("row.*")


def remember(marked: DataFrame, path: str) -> None:
    """Write the ranges of the touched blocks with the ids of the batch added."""
    order = Window.partitionBy("block").orderBy("first", F.col("row").isNotNull())
    opens = F.coalesce(F.col("first") > F.col("reached") + 1, F.lit(True))
    numbered = marked.select("block", "first", "last", F.sum(opens.cast("int")).over(order).alias("nth"))
    ranges = numbered.groupBy("block", "nth").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    blocks = ranges.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
    write_changes(blocks, path, ["block"])
