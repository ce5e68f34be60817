"""Joining each row with the event in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from richlens.functions.time import utc_hour


def as_of_join(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str, ties: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """``rows`` with the ``payload`` of the event in force at ``row_time``: of the
    key's events at or before it the latest, ties to the greatest ``ties``.

    Every row stays, repeats included; rows without such an event, or with a null
    key or time, get nulls.  ``payload`` names must differ from the names in ``rows``.

    A key's events are dealt out by hour.  Inside an hour a running maximum finds
    the event before each row; what came in earlier hours is one value per hour.
    So a key with a tenth of all events is spread over as many tasks as it has
    hours, and only hours that hold rows move their single events.
    """
    known = F.col(key).isNotNull() & F.col(row_time).isNotNull()
    event = F.struct(F.col(event_time).alias("_at"), *ties, F.struct(*payload).alias("_payload"))
    dealt = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()) \
        .select(F.col(key).alias("_key"), utc_hour(event_time).alias("_hour"), event.alias("_event"))
    asked = rows.where(known).select(F.col(key).alias("_key"), utc_hour(row_time).alias("_hour"), F.struct(*rows.columns).alias("_row"))
    hours = asked.select("_key", "_hour").distinct()

    before = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = dealt.groupBy("_key", "_hour").agg(F.max("_event").alias("_last"), F.lit(False).alias("_asked")) \
        .unionByName(hours.withColumns({"_last": F.lit(None), "_asked": F.lit(True)}))
    carried = per_hour.groupBy("_key", "_hour").agg(F.max("_last").alias("_last"), F.max("_asked").alias("_asked")) \
        .withColumn("_earlier", F.max("_last").over(before)).where("_asked").select("_key", "_hour", "_earlier")

    near = dealt.join(hours, ["_key", "_hour"], "left_semi").select("_key", "_hour", F.col("_event._at").alias("_time"), "_event", F.lit(None).alias("_row"))
    both = near.unionByName(asked.select("_key", "_hour", F.col(f"_row.{row_time}").alias("_time"), F.lit(None).alias("_event"), "_row"))
    in_hour = Window.partitionBy("_key", "_hour").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = both.withColumn("_near", F.max("_event").over(in_hour)).where(F.col("_row").isNotNull()).select("_key", "_hour", "_row", "_near")
    found = placed.join(carried, ["_key", "_hour"]).withColumn("_found", F.coalesce("_near", "_earlier"))
    out = found.select("_row.*", *[F.col(f"_found._payload.{c}").alias(c) for c in payload])
    return out.unionByName(rows.where(~known), allowMissingColumns=True)
