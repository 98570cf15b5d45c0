"""Trip marts over staged taxi trips.

Every function takes staged (or unified) trip DataFrames and returns a lazy
DataFrame.  Aggregations are plain ``groupBy().agg()``, so Spark runs a
partial aggregate before the shuffle: a hot month, feed or zone is combined
map-side and no single task receives its raw rows.  Rankings run after the
aggregation, on at most one row per zone or zone pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.functions import (
    MONEY,
    iso_weekday,
    month_key,
    surrogate_key,
    week_of_year,
)

SUM_MONEY = T.DecimalType(38, 10)

# Declared names and types of the monthly mart, in output order.
MONTHLY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("trip_month", T.StringType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_passengers", T.LongType()),
        T.StructField("total_trip_distance", SUM_MONEY),
        T.StructField("total_fare_amount", SUM_MONEY),
        T.StructField("total_tip_amount", SUM_MONEY),
        T.StructField("total_revenue", SUM_MONEY),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("refresh_date", T.TimestampNTZType()),
    ]
)


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("trip_month", month_key("pickup_datetime"))


def monthly_totals(trips: DataFrame) -> DataFrame:
    """Count and five sums per pickup month and feed, before keys and stamps.

    A NULL pickup forms a NULL month; a sum over only NULLs is NULL.
    """
    return _month(trips).groupBy("trip_month", "taxi_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").cast("long").alias("total_passengers"),
        F.sum("trip_distance").alias("total_trip_distance"),
        F.sum("fare_amount").alias("total_fare_amount"),
        F.sum("tip_amount").alias("total_tip_amount"),
        F.sum("total_amount").alias("total_revenue"),
    )


def finish_monthly_summary(totals: DataFrame, refresh: F.Column) -> DataFrame:
    """Add the month-and-feed key and the refresh time in declared order."""
    return totals.select(
        surrogate_key("trip_month", "taxi_type").alias("trip_id"),
        "trip_month",
        "total_trips",
        "total_passengers",
        "total_trip_distance",
        "total_fare_amount",
        "total_tip_amount",
        "total_revenue",
        "taxi_type",
        refresh.cast("timestamp_ntz").alias("refresh_date"),
    )


def monthly_summary(trips: DataFrame, refresh: F.Column) -> DataFrame:
    """Monthly mart: one row per pickup month and feed."""
    return finish_monthly_summary(monthly_totals(trips), refresh)


def sort_monthly_summary(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("trip_month").asc_nulls_last(), F.col("taxi_type").asc_nulls_last())


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup day and feed with the day's calendar attributes."""
    daily = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .withColumn("trip_date", F.col("pickup_datetime").cast("date"))
        .groupBy("trip_date", "taxi_type")
        .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue"))
    )
    return daily.select(
        "trip_date",
        "taxi_type",
        iso_weekday("trip_date").alias("isodow"),
        week_of_year("trip_date").alias("week"),
        "total_trips",
        "total_revenue",
    )


def weekly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per calendar week (seven-day blocks from 1 January) and feed."""
    d = F.col("pickup_datetime").cast("date")
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(
            "taxi_type",
            F.year(d).cast("int").alias("year"),
            week_of_year(d).alias("week"),
        )
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )


def hourly_pickup_profile(trips: DataFrame) -> DataFrame:
    """Trips by ISO weekday and hour of pickup per feed."""
    ts = F.col("pickup_datetime")
    return (
        trips.where(ts.isNotNull())
        .groupBy("taxi_type", iso_weekday(ts.cast("date")).alias("isodow"), F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )


def rolling_7day_trips(trips: DataFrame) -> DataFrame:
    """Daily trips and the trailing seven-calendar-day total per feed.

    The window runs over at most one row per feed and day, after the
    aggregation, with a range frame on the day number so gaps add nothing.
    """
    daily = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy("taxi_type", F.col("pickup_datetime").cast("date").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips_day"))
        .withColumn("_day", F.unix_date("trip_date"))
    )
    w = Window.partitionBy("taxi_type").orderBy("_day").rangeBetween(-6, 0)
    return daily.select("taxi_type", "trip_date", "trips_day", F.sum("trips_day").over(w).alias("trips_7d"))


def days_without_trips(spark, trips_by_feed: dict[str, DataFrame], start: str, end: str) -> DataFrame:
    """Calendar days in ``[start, end]`` on which a feed has no staged trip.

    Only the distinct pickup dates inside the range are kept from the trips
    (a partial aggregate), then anti-joined against the day spine.
    """
    from faregrid.operators.calendar import date_spine

    spine = date_spine(spark, start, end).select(F.col("date").alias("trip_date"))
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    gaps = []
    for label, trips in trips_by_feed.items():
        seen = (
            trips.where((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi))
            .select(F.col("pickup_datetime").cast("date").alias("trip_date"))
            .distinct()
        )
        gaps.append(
            spine.join(seen, "trip_date", "left_anti").select(F.lit(label).alias("taxi_type"), "trip_date")
        )
    out = gaps[0]
    for g in gaps[1:]:
        out = out.unionByName(g)
    return out


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    """Duration in minutes per month and feed; negative durations counted apart."""
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    # An interval between zone-less times does not depend on the session's time zone.
    minutes = (d - p).cast("interval second").cast("decimal(18,6)").cast("double") / 60
    valid = F.when(d >= p, minutes)
    return (
        _month(trips.where(p.isNotNull() & d.isNotNull()))
        .groupBy("trip_month", "taxi_type")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.count(F.when(d < p, 1)).alias("negative_duration_trips"),
            F.avg(valid).alias("avg_minutes"),
            F.max(valid).alias("max_minutes"),
        )
    )


def airport_trips_monthly(yellow: DataFrame) -> DataFrame:
    """Yellow trips that paid an airport fee, and the fees, per pickup month."""
    fee = F.col("airport_fee")
    return (
        _month(yellow)
        .groupBy("trip_month")
        .agg(
            F.count(F.when(fee > 0, 1)).alias("airport_trips"),
            F.coalesce(F.sum(F.when(fee > 0, fee)), F.lit(0).cast(SUM_MONEY)).alias("airport_fee_total"),
        )
    )


def trip_distance_histogram(trips: DataFrame) -> DataFrame:
    """Trips per whole-mile distance bucket (50 and above share bucket 50)."""
    dist = F.col("trip_distance")
    bucket = F.when(dist >= 50, F.lit(50)).otherwise(F.floor(dist)).cast("int")
    return trips.groupBy("taxi_type", bucket.alias("distance_bucket")).agg(F.count(F.lit(1)).alias("trips"))


def monthly_summary_by_borough(trips: DataFrame) -> DataFrame:
    """Trips and revenue per month, feed and pickup borough text."""
    return (
        _month(trips)
        .groupBy("trip_month", "taxi_type", "pickup_borough")
        .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue"))
    )


def top_pickup_zones(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest pickup zones per month and feed (ties by smaller id).

    Ranking happens after aggregation on at most one row per zone and group
    (with a group limit before the shuffle), and the zone text is attached to
    the n kept rows only.
    """
    counts = (
        _month(trips.where(F.col("pickup_datetime").isNotNull()))
        .groupBy("trip_month", "taxi_type", "pickup_location_id")
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )
    w = Window.partitionBy("trip_month", "taxi_type").orderBy(
        F.desc("total_trips"), F.asc_nulls_first("pickup_location_id")
    )
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    z = zones.select(F.col("LocationID").cast("long").alias("_zid"), F.col("Zone").alias("pickup_zone"))
    return ranked.join(z, ranked["pickup_location_id"] == z["_zid"], "left").select(
        "trip_month", "taxi_type", "rank", "pickup_location_id", "pickup_zone", "total_trips"
    )


def top_routes(trips: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent pickup-dropoff pairs per feed over the whole period.

    ``row_number() <= n`` lets Spark plan a group limit on each side of the
    shuffle, so every task sends at most n pairs per feed to the ranking.
    """
    counts = trips.groupBy("taxi_type", "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue")
    )
    w = Window.partitionBy("taxi_type").orderBy(
        F.desc("total_trips"), F.asc("pickup_location_id"), F.asc("dropoff_location_id")
    )
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("taxi_type", "rank", "pickup_location_id", "dropoff_location_id", "total_trips", "total_revenue")
    )


def borough_flow_matrix(trips: DataFrame) -> DataFrame:
    """Trips between pickup and drop-off borough per month and feed."""
    return (
        _month(trips)
        .groupBy("trip_month", "taxi_type", "pickup_borough", "dropoff_borough")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


# Code fields counted per feed: (field name in the dictionaries, staged column).
CODE_FIELDS = {
    "YELLOW": (("VENDORID", "vendor_id"), ("RATECODEID", "rate_code_id"), ("PAYMENT_TYPE", "payment_type")),
    "GREEN": (
        ("VENDORID", "vendor_id"),
        ("RATECODEID", "rate_code_id"),
        ("PAYMENT_TYPE", "payment_type"),
        ("TRIP_TYPE", "trip_type"),
    ),
}


def code_mix_by_month(trips_by_feed: dict[str, DataFrame], codes: DataFrame) -> DataFrame:
    """Trips per month, feed, code field and code, labelled from the dictionaries.

    Trips are first totalled per month and code combination (a partial
    aggregate over the raw rows), then the small totals are unpivoted, summed
    per field and labelled.
    """
    parts = []
    for label, trips in trips_by_feed.items():
        fields = CODE_FIELDS[label]
        combos = _month(trips).groupBy("trip_month", *[c for _, c in fields]).agg(F.count(F.lit(1)).alias("n"))
        stacked = F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).cast("long").alias("code")) for f, c in fields])
        )
        parts.append(combos.select("trip_month", F.lit(label).alias("taxi_type"), stacked.alias("fc"), "n"))
    mix = parts[0]
    for p in parts[1:]:
        mix = mix.unionByName(p)
    mix = mix.groupBy("trip_month", "taxi_type", F.col("fc.field").alias("field"), F.col("fc.code").alias("code")).agg(
        F.sum("n").cast("long").alias("trips")
    )
    labels = codes.groupBy(
        F.col("FIELD").alias("_f"), F.col("CODE").cast("long").alias("_c"), F.col("FEED").alias("_feed")
    ).agg(F.min("VALUE").alias("label"))
    cond = (mix["field"] == labels["_f"]) & (mix["code"] == labels["_c"]) & (mix["taxi_type"] == labels["_feed"])
    return mix.join(labels, cond, "left").select("trip_month", "taxi_type", "field", "code", "label", "trips")


def monthly_revenue_change(summary: DataFrame) -> DataFrame:
    """Month-over-month revenue change per feed; gaps are not bridged."""
    month_number = F.substring("trip_month", 1, 4).cast("int") * 12 + F.substring("trip_month", 6, 2).cast("int")
    month_before = Window.partitionBy("taxi_type").orderBy(month_number).rangeBetween(-1, -1)
    joined = summary.where(F.col("trip_month").isNotNull()).withColumn(
        "previous_revenue", F.first("total_revenue").over(month_before)
    )
    ratio = F.try_divide(F.col("total_revenue").cast("double"), F.col("previous_revenue").cast("double")) - 1
    return joined.select(
        "taxi_type",
        "trip_month",
        "total_revenue",
        "previous_revenue",
        F.when(F.col("previous_revenue") != 0, ratio).cast("double").alias("change_ratio"),
    )


def tip_rate_by_payment(trips: DataFrame) -> DataFrame:
    """Tips relative to fares per month, feed and payment type."""
    agg = (
        _month(trips)
        .groupBy("trip_month", "taxi_type", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("tip_amount").alias("total_tip"),
            F.sum("fare_amount").alias("total_fare"),
        )
    )
    rate = F.when(F.col("total_fare") != 0, F.col("total_tip").cast("double") / F.col("total_fare").cast("double"))
    return agg.withColumn("tip_rate", rate.cast("double"))


def unknown_zone_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids per feed and role that the zone lookup does not know."""
    per_role = trips.select(
        "taxi_type",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
            )
        ).alias("r"),
    )
    counts = per_role.groupBy("taxi_type", F.col("r.role").alias("role"), F.col("r.location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    known = zones.select(F.col("LocationID").cast("long").alias("location_id"))
    return counts.join(known, "location_id", "left_anti").select("taxi_type", "role", "location_id", "trips")


def fare_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile fare per month and feed.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    partial sketches, so its rank error is at most ``1 / accuracy`` of n.
    """
    fare = F.col("fare_amount").cast("double")
    q = F.percentile_approx(fare, [0.5, 0.9, 0.99], accuracy)
    return (
        _month(trips.where(F.col("pickup_datetime").isNotNull() & F.col("fare_amount").isNotNull()))
        .groupBy("trip_month", "taxi_type")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "trip_month",
            "taxi_type",
            "trips",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def distinct_routes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pickup-dropoff pairs per month and feed (HyperLogLog++)."""
    pair = F.struct("pickup_location_id", "dropoff_location_id")
    return (
        _month(trips)
        .groupBy("trip_month", "taxi_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("routes"))
    )


def frequent_pickup_zones(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of their feed's trips.

    Counts are exact: the per-zone count is one partial-aggregated pass whose
    state per task is bounded by the number of distinct zones, and the feed
    totals are the sum of those counts.
    """
    counts = trips.groupBy("taxi_type", "pickup_location_id").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("taxi_type"))
    return (
        counts.withColumn("_n", total)
        .where(F.col("pickup_location_id").isNotNull() & (F.col("trips") >= F.col("_n") * F.lit(share)))
        .select("taxi_type", "pickup_location_id", "trips")
    )


def refund_report(raw_by_feed: dict[str, DataFrame], pickup_cols: dict[str, str]) -> DataFrame:
    """Negative amounts per feed and month over the raw (unclamped) rows."""
    from faregrid.operators.staging import raw_column

    parts = []
    for label, raw in raw_by_feed.items():
        total = raw_column(raw, "total_amount")
        fare = raw_column(raw, "fare_amount")
        parts.append(
            raw.select(
                F.lit(label).alias("taxi_type"),
                month_key(raw_column(raw, pickup_cols[label]).cast("timestamp_ntz")).alias("trip_month"),
                F.when(~F.isnan(total), total).cast(MONEY).alias("total_amount"),
                F.when(~F.isnan(fare), fare).alias("fare_amount"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    t, f = F.col("total_amount"), F.col("fare_amount")
    return (
        rows.where((t < 0) | (f < 0))
        .groupBy("taxi_type", "trip_month")
        .agg(
            F.count(F.when(t < 0, 1)).alias("refund_trips"),
            F.sum(F.when(t < 0, t)).cast(SUM_MONEY).alias("refund_amount"),
            F.count(F.when(f < 0, 1)).alias("negative_fare_trips"),
        )
    )


def zone_net_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups, drop-offs and their difference per zone, month and feed.

    Each trip counts once as a pickup in its pickup zone and once as a drop-off
    in its drop-off zone (the month is the pickup's); the counts are partial
    aggregates, and zone names are attached to the per-zone rows only.
    """
    roles = _month(trips).select(
        "trip_month",
        "taxi_type",
        F.explode(
            F.array(
                F.struct(F.col("pickup_location_id").alias("location_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
                F.struct(F.col("dropoff_location_id").alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
            )
        ).alias("r"),
    )
    flow = roles.groupBy("trip_month", "taxi_type", F.col("r.location_id").alias("location_id")).agg(
        F.sum("r.p").cast("long").alias("pickups"), F.sum("r.d").cast("long").alias("dropoffs")
    )
    z = zones.select(F.col("LocationID").cast("long").alias("_zid"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone"))
    return flow.join(z, flow["location_id"] == z["_zid"], "left").select(
        "trip_month", "taxi_type", "location_id", "borough", "zone", "pickups", "dropoffs",
        (F.col("pickups") - F.col("dropoffs")).alias("net_flow"),
    )


def pickup_date_range(trips: DataFrame) -> DataFrame:
    """First and last pickup date over the given trips (one row)."""
    d = F.col("pickup_datetime").cast("date")
    return trips.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def vendor_monthly_revenue(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Trips and revenue per pickup month, feed and vendor, with the vendor's
    name from the feed's code dictionary (the smallest name if listed twice,
    NULL if not listed).  Aggregated first; labels join the small result."""
    totals = _month(trips).groupBy("trip_month", "taxi_type", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue")
    )
    names = (
        codes.where(F.col("FIELD") == "VENDORID")
        .groupBy(F.col("CODE").cast("long").alias("_code"), F.col("FEED").alias("_feed"))
        .agg(F.min("VALUE").alias("vendor_name"))
    )
    cond = (totals["vendor_id"] == names["_code"]) & (totals["taxi_type"] == names["_feed"])
    return totals.join(names, cond, "left").select(
        "trip_month", "taxi_type", "vendor_id", "vendor_name", "trips", "total_revenue"
    )


def feed_share_by_borough(taxi: DataFrame, for_hire: DataFrame, zones: DataFrame) -> DataFrame:
    """How each month's and pickup borough's trips divide between the three feeds.

    Trips are counted per zone first; boroughs are looked up for those counts
    only.  A missing or unknown zone has a NULL borough, a group of its own.
    """
    columns = ["taxi_type", "trip_month", "pickup_location_id"]
    trips = _month(taxi).select(*columns).unionByName(
        _month(for_hire).withColumn("taxi_type", F.lit("FHV")).select(*columns)
    )
    per_zone = trips.groupBy(*columns).count()
    boroughs = zones.select(F.col("LocationID").cast("long").alias("_zone_id"), F.col("Borough").alias("pickup_borough"))
    feeds = {"yellow": "YELLOW", "green": "GREEN", "fhv": "FHV"}
    counts = (
        per_zone.join(boroughs, F.col("pickup_location_id") == F.col("_zone_id"), "left")
        .groupBy("trip_month", "pickup_borough")
        .agg(
            *[
                F.sum(F.when(F.col("taxi_type") == label, F.col("count")).otherwise(0)).alias(f"{feed}_trips")
                for feed, label in feeds.items()
            ]
        )
    )
    total = sum((F.col(f"{feed}_trips") for feed in feeds), F.lit(0))
    return counts.select("*", *[(F.col(f"{feed}_trips") / total).alias(f"{feed}_share") for feed in feeds])


# Charges that make up a trip's total, per feed.
SHARED_CHARGES = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
)
CHARGES = {"YELLOW": (*SHARED_CHARGES, "Airport_fee"), "GREEN": (*SHARED_CHARGES, "ehail_fee")}


def total_amount_check(raw_by_feed: dict[str, DataFrame], pickup_cols: dict[str, str]) -> DataFrame:
    """How far charged totals depart from the sum of their charges, per feed and
    month, over raw rows; a missing charge is 0, a missing total is no trip here."""
    from faregrid.operators.staging import raw_money

    parts = []
    for label, raw in raw_by_feed.items():
        charges = [F.coalesce(raw_money(raw, c), F.lit(0).cast(MONEY)) for c in CHARGES[label]]
        parts.append(
            raw.select(
                F.lit(label).alias("taxi_type"),
                month_key(F.col(pickup_cols[label]).cast("timestamp_ntz")).alias("trip_month"),
                (raw_money(raw, "total_amount") - sum(charges[1:], charges[0])).alias("difference"),
            )
        )
    difference = F.col("difference")
    return (
        reduce(DataFrame.unionByName, parts)
        .where(difference.isNotNull())
        .groupBy("taxi_type", "trip_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(difference >= F.lit("0.01").cast(MONEY), 1)).alias("overcharged_trips"),
            F.count(F.when(difference <= F.lit("-0.01").cast(MONEY), 1)).alias("undercharged_trips"),
            F.sum(difference).cast(SUM_MONEY).alias("net_difference"),
        )
    )


def year_over_year(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup month against the same month a year earlier.

    The year before is looked up among the monthly totals, so trips are read once.
    """
    year = F.substring("trip_month", 1, 4).cast("int")
    year_before = Window.partitionBy(F.substring("trip_month", 6, 2)).orderBy(year).rangeBetween(-1, -1)
    monthly = (
        _month(trips.where(F.col("pickup_datetime").isNotNull()))
        .groupBy("trip_month")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast(SUM_MONEY).alias("revenue"))
    )
    compared = monthly.withColumns(
        {f"{figure}_year_before": F.first(figure).over(year_before) for figure in ("trips", "revenue")}
    )

    def change(figure: str):
        return F.try_divide(F.col(figure).cast("double"), F.col(f"{figure}_year_before").cast("double")) - 1

    return compared.select(
        "trip_month",
        "trips", "trips_year_before", change("trips").alias("trips_change"),
        "revenue", "revenue_year_before", change("revenue").alias("revenue_change"),
    )
