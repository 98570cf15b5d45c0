"""Running the fleet: how many vehicles a day needs, where they will be needed, and
which trips were charged too much."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.prefix import middle_values, running_total
from faregrid.sources.tables import checkpoint_dir

ROUTE = ["taxi_type", "pickup_location_id", "dropoff_location_id"]


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The most trips under way at once, per feed and day with pickups, and the first
    moment of the day at which so many were.

    A trip is under way from its pickup until just before its drop-off; trips that do not
    end after they start are left out.  Every start adds one and every end takes one away.
    These changes are summed per moment first, and their running total is cut into chunks,
    so a feed with most of the trips is spread over tasks.  A change of 0 at midnight brings
    in the trips that began the day before.
    """

    def change(at, by: int, starts: int):
        return F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(starts).alias("starts"))

    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    midnight = pickup.cast("date").cast("timestamp_ntz")
    changes = (
        trips.where(dropoff > pickup)
        .select("taxi_type", F.inline(F.array(change(pickup, 1, 1), change(dropoff, -1, 0), change(midnight, 0, 0))))
        .groupBy("taxi_type", "at")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    )
    under_way = running_total(changes, "taxi_type", ["at"], "change", "trips")
    fullest = F.min(F.struct((-F.col("trips")).alias("fewer"), "at"))
    days = under_way.groupBy("taxi_type", F.col("at").cast("date").alias("trip_date")).agg(
        fullest.alias("peak"), F.sum("starts").alias("starts")
    )
    return days.where("starts > 0").select(
        "taxi_type", "trip_date", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_at")
    )


def route_fare_outliers(trips: DataFrame, factor: float = 3, broadcast_routes: int = 200_000) -> DataFrame:
    """Trips that cost more than ``factor`` times the usual fare of their route.

    A route is a feed, a pickup and a drop-off location.  Its usual fare is the exact
    median of its fares above 0, the lower of the two middle ones for an even count.
    Up to ``broadcast_routes`` routes are sent to every task, so the trips need no shuffle;
    more are joined by sorting.
    """
    checkpoint_dir(trips.sparkSession)
    charged = trips.where(F.col("fare_amount") > 0)
    fares = charged.select(F.struct(*ROUTE).alias("route"), "fare_amount")
    usual = middle_values(fares, "route", "fare_amount").select(
        *[F.col(f"route.{c}").alias(f"_{c}") for c in ROUTE], F.col("lower").alias("usual_fare"), F.col("n").alias("route_trips")
    ).checkpoint()
    if usual.count() <= broadcast_routes:
        usual = F.broadcast(usual)
    same_route = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROUTE]
    return charged.join(usual, same_route).where(F.col("fare_amount") > F.col("usual_fare") * F.lit(str(factor)).cast("decimal(9,4)")).select(
        "taxi_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
        "trip_distance", "fare_amount", "usual_fare", "route_trips",
    )


def pickup_demand_forecast(trips: DataFrame, month: str, weeks: int = 42, evidence: int = 100) -> DataFrame:
    """Expected pickups per feed, location and hour of ``month`` ('2024-12'), beside those
    that took place.

    Learned from the ``weeks`` before the month alone: a location's average for the hour of
    the day, times how busy the feed is on that weekday at that hour.  Single locations
    have too few trips for a weekday pattern of their own, so all of a feed's locations
    share one, drawn towards 1 as if ``evidence`` more trips had come evenly.  Every
    location with a pickup at any time before the month has a row for each hour.
    """
    start = _dt.date.fromisoformat(f"{month}-01")
    end = (start + _dt.timedelta(days=31)).replace(day=1)
    opening = start - _dt.timedelta(weeks=weeks)

    def midnight(day: _dt.date):
        return F.lit(day.isoformat()).cast("timestamp_ntz")

    at, place = F.col("pickup_datetime"), ["taxi_type", "pickup_location_id"]
    past = (
        trips.where(at < midnight(start))
        .groupBy(*place, F.hour(at).alias("hour"), F.weekday(at).alias("weekday"))
        .agg(F.count(F.when(at >= midnight(opening), 1)).alias("n"))
    )
    counted = past.groupBy(*place, "hour").agg(F.sum("n").alias("n"))
    by_weekday = past.groupBy("taxi_type", "hour", "weekday").agg(F.sum("n").alias("on_day"))
    by_hour = past.groupBy("taxi_type", "hour").agg(F.sum("n").alias("on_all"))
    every_day = by_hour.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    busy = every_day.join(by_weekday, ["taxi_type", "hour", "weekday"], "left").select(
        "taxi_type", "hour", "weekday",
        ((F.coalesce("on_day", F.lit(0)) + evidence) / (F.col("on_all") / 7 + evidence)).alias("busy"),
    )
    took_place = (
        trips.where((at >= midnight(start)) & (at < midnight(end)))
        .groupBy(*place, F.date_trunc("hour", at).cast("timestamp_ntz").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("actual_trips"))
    )
    hours = F.sequence(midnight(start), midnight(end) - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    rows = past.select(*place).distinct().withColumn("pickup_hour", F.explode(hours))
    rows = rows.withColumns({"hour": F.hour("pickup_hour"), "weekday": F.weekday("pickup_hour")})
    average = F.coalesce(F.col("n"), F.lit(0)) / (7 * weeks)
    return (
        rows.join(counted, [*place, "hour"], "left")
        .join(busy, ["taxi_type", "hour", "weekday"], "left")
        .join(took_place, [*place, "pickup_hour"], "left")
        .select(
            *place, "pickup_hour",
            (average * F.coalesce("busy", F.lit(1.0))).alias("predicted_trips"),
            F.coalesce("actual_trips", F.lit(0)).cast("long").alias("actual_trips"),
        )
    )
