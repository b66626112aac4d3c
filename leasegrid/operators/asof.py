"""As-of link: for each target row, the latest event of the same key at or before it.

Exact and skew-tolerant without pairing every event with every target of a
key: rows are split by (key, UTC day). Within a day a window carries the
last event forward; a target with no event earlier that day takes the last
event of the most recent earlier day, found on a small per-(key, day)
summary table whose windows hold one row per day. A key crawled very often
is thus spread over its days instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasegrid.session import checkpointed


def asof_latest(targets: DataFrame, events: DataFrame, key: str, ts: str,
                value: str, out: str) -> DataFrame:
    """Add column ``out`` to ``targets``: ``value`` of the latest event with the
    same ``key`` and ``ts`` at or before the target's ``ts`` (null if none).

    Events win ties with targets at the same instant; of several events at one
    instant, the one with the greatest ``value`` is the latest. Null keys match
    nothing. ``targets`` must not already hold a column named ``out``.
    """
    ev = events.filter(F.col(key).isNotNull()).select(F.col(key).alias("_k"), F.col(ts).alias("_t"),
                       F.col(value).alias("_v"), F.lit(0).alias("_side"))
    tg = targets.withColumn("_row", F.monotonically_increasing_id()).transform(checkpointed)
    tk = tg.select(F.col(key).alias("_k"), F.col(ts).alias("_t"),
                   F.lit(None).cast(ev.schema["_v"].dataType).alias("_v"),
                   F.lit(1).alias("_side"), F.col("_row"))
    both = ev.withColumn("_row", F.lit(None).cast("long")).unionByName(tk)
    both = both.withColumn("_day", F.to_date("_t"))
    order = [F.col("_t"), F.col("_side"), F.col("_v")]
    in_day = Window.partitionBy("_k", "_day").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumn("_same_day", F.last("_v", ignorenulls=True).over(in_day))

    # Latest event of each earlier day: one row per (key, day) with events or
    # targets; a target day's row sorts before the same day's event row, so
    # it carries only strictly earlier days forward.
    event_days = (ev.withColumn("_day", F.to_date("_t")).groupBy("_k", "_day")
                  .agg(F.max_by("_v", F.struct("_t", "_v")).alias("_day_last"))
                  .withColumn("_dside", F.lit(1)))
    target_days = (carried.filter("_side = 1").select("_k", "_day").distinct()
                   .withColumn("_day_last", F.lit(None).cast(ev.schema["_v"].dataType))
                   .withColumn("_dside", F.lit(0)))
    by_day = Window.partitionBy("_k").orderBy("_day", "_dside").rowsBetween(
        Window.unboundedPreceding, -1)
    lookup = (event_days.unionByName(target_days)
              .withColumn("_earlier", F.last("_day_last", ignorenulls=True).over(by_day))
              .filter("_dside = 0").select("_k", "_day", "_earlier"))
    resolved = (carried.filter("_side = 1")
                .join(lookup, ["_k", "_day"], "left")
                .select("_row", F.coalesce("_same_day", "_earlier").alias(out)))
    return tg.join(resolved, "_row", "left").drop("_row")
