"""Arrival forecasts: when planned routes reach their stops.

A predicted service time is the time from completing one stop to completing the next, so the
arrival at a stop is that at the route's first timed stop plus all service times in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.operators.sequence import running_sum

# Stops of a long route are summed in groups of this many stop numbers.
STOPS_PER_GROUP = 1000


def route_arrivals(stops: DataFrame) -> DataFrame:
    """When each stop is reached, counted from its route's anchor.

    ``stops`` has one row per request: request_id, route_id, stop_seq, eta_at (UTC) and
    predicted_minutes. The anchor is the first stop, by stop_seq and request_id, with a planned
    arrival. Stops before it, and routes without one, get no forecast.
    """
    place = F.struct("stop_seq", "request_id")
    anchors = stops.where(F.col("eta_at").isNotNull()).groupBy("route_id").agg(
        F.min(F.struct(place.alias("place"), F.col("eta_at").alias("at"))).alias("_anchor")
    )
    timed = stops.join(anchors, "route_id", "left").withColumn("_step", F.when(place > F.col("_anchor.place"), F.col("predicted_minutes")).otherwise(0.0))
    group = F.floor(F.col("stop_seq") / STOPS_PER_GROUP)
    summed = running_sum(timed, ["route_id"], ["stop_seq", "request_id"], "_step", group, "_minutes")
    minutes = F.when(place >= F.col("_anchor.place"), F.col("_minutes"))
    since_anchor = F.make_dt_interval(secs=(minutes * 60).cast("decimal(18,6)"))
    forecast = summed.withColumn("minutes_from_anchor", minutes).withColumn("predicted_at", F.col("_anchor.at") + since_anchor)
    delay = (F.col("predicted_at") - F.col("eta_at")).cast("interval second").cast("decimal(18,6)").cast("double") / 60
    return forecast.select(
        "request_id", "route_id", "stop_seq", "eta_at", "predicted_minutes", "minutes_from_anchor", "predicted_at",
        delay.alias("delay_minutes"),
    )
