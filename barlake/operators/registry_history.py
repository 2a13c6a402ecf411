"""The registry's past: when each series was switched on and off, and what held at a given time.

A change is a series with ``changed_at`` and the state ``is_active`` that holds from then on. Each change begins a
version that is valid until the next change of its series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.assets import DEACTIVATED, INSERTED, REACTIVATED
from barlake.schemas import SERIES

ACTIVE = "active"
INACTIVE = "inactive"
UNREGISTERED = "unregistered"


def sync_changes(actions: DataFrame, now: dt.datetime) -> DataFrame:
    """The changes that a watchlist sync made."""
    made = actions.where(F.col("action").isin(INSERTED, REACTIVATED, DEACTIVATED))
    return made.select(*SERIES, F.lit(now).cast("timestamp").alias("changed_at"), "is_active")


def new_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes that add to a history, as ``series, valid_from, is_active``.

    Of two changes of one series at one time, being active wins, whichever was recorded first.
    """
    timed = changes.where("changed_at is not null and is_active is not null")
    reduced = timed.groupBy(*SERIES, F.col("changed_at").alias("valid_from")).agg(F.max("is_active").alias("is_active"))
    known = versions.select(*SERIES, "valid_from", F.col("is_active").alias("_known"))
    added = reduced.join(known, [*SERIES, "valid_from"], "left").where("_known is null or is_active > _known")
    return added.drop("_known")


def with_changes(versions: DataFrame, new: DataFrame) -> DataFrame:
    """The history after the :func:`new_changes`, with the end of each version set anew."""
    key = [*SERIES, "valid_from"]
    starts = versions.join(new, key, "left_anti").select(*key, "is_active").unionByName(new.select(*key, "is_active"))
    following = F.lead("valid_from").over(Window.partitionBy(*SERIES).orderBy("valid_from"))
    return starts.select(*SERIES, "is_active", "valid_from", following.alias("valid_to"))


def state_at(events: DataFrame, versions: DataFrame, time: str) -> DataFrame:
    """``events`` with the ``state`` of their series at the column ``time``, and the bounds of that version.

    A series without a version at that time, or an event without a time, is ``unregistered``. At most one version fits
    an event. People switch series by hand, so a series has few versions to look through.
    """
    then = versions.select(*[F.col(c).alias(f"_{c}") for c in SERIES], F.col("is_active").alias("_active"), "valid_from", "valid_to")
    fits = (F.col(time) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(time) < F.col("valid_to")))
    for c in SERIES:
        fits = fits & (F.col(c) == F.col(f"_{c}"))
    state = F.when(F.col("_active"), ACTIVE).when(~F.col("_active"), INACTIVE).otherwise(UNREGISTERED)
    return events.join(then, fits, "left").select(*events.columns, state.alias("state"), "valid_from", "valid_to")
