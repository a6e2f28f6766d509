"""Market jobs: zone prices and country generation per UTC hour, and views on them.

Raw payloads are decoded once per job (``from_json`` + ``inline``), re-sent and
corrected values are resolved per instant (latest fetch wins), and the
15-minute values are averaged per hour on a gap-free spine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numbers import german_money
from gridcast.functions.timefmt import day_name, iso_weekday, local_wall_clock, utc_offset_hours
from gridcast.operators.resample import hourly_mean, latest_values, resample_mean
from gridcast.sources.market_payloads import (classify_market_payloads, generation_points,
                                              market_rejects, price_points, resolve_areas,
                                              trimmed)
from gridcast.sources.tables import read_table

# Production types that get their own column in the wide generation table
# (type name as sent, column name).
GENERATION_COLUMNS = [
    ("Solar", "solar"),
    ("Wind onshore", "wind_onshore"),
    ("Wind offshore", "wind_offshore"),
    ("Hydro run-of-river", "hydro_run_of_river"),
    ("Biomass", "biomass"),
    ("Fossil gas", "fossil_gas"),
    ("Hard coal", "hard_coal"),
    ("Load", "load"),
]


def _payloads(spark: SparkSession, folder: str, endpoint: str, kind: str, area: str | None = None) -> DataFrame:
    """Classified payloads with their area; with ``area``, no other area's bodies are parsed."""
    payloads = read_table(spark, folder, "market_payloads").where(F.col("endpoint") == endpoint)
    if area is not None:
        payloads = payloads.where(F.lower(trimmed(F.col("area"))) == area.lower())
    return resolve_areas(classify_market_payloads(payloads),
                         read_table(spark, folder, "market_areas"), kind)


def build_hourly_prices(classified: DataFrame) -> DataFrame:
    """Hourly zone prices from classified price payloads with ``area_code``."""
    return hourly_from_points(price_points(classified))


def hourly_from_points(points: DataFrame) -> DataFrame:
    """Hourly zone prices from decoded 15-minute ones, the newest fetch winning."""
    kept = latest_values(points.withColumnRenamed("area_code", "zone"), ["zone"], "price")
    return (hourly_mean(kept, ["zone"], "price", "price")
            .select("zone", "ts", "price", "n_values"))


def fetched_price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched 15-minute price of every bidding zone, corrections beside the values they replace."""
    return price_points(_payloads(spark, folder, "price", "bidding_zone"))


def hourly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute zone prices, corrections resolved, averaged per UTC hour."""
    return build_hourly_prices(_payloads(spark, folder, "price", "bidding_zone"))


def zone_prices(spark: SparkSession, folder: str, zone: str) -> DataFrame:
    """Hourly prices of one bidding zone (only its payloads are decoded)."""
    classified = _payloads(spark, folder, "price", "bidding_zone", zone)
    return build_hourly_prices(classified.where(F.col("area_code") == zone))


def default_zone(spark: SparkSession, folder: str) -> str:
    """The first bidding zone, by code, that has any decodable price."""
    classified = _payloads(spark, folder, "price", "bidding_zone")
    row = (price_points(classified).where(F.col("price").isNotNull())
           .agg(F.min("area_code").alias("zone")).first())
    if row is None or row["zone"] is None:
        raise ValueError("no bidding zone has prices")
    return row["zone"]


def build_hourly_generation(classified: DataFrame) -> DataFrame:
    kept = latest_values(generation_points(classified).withColumnRenamed("area_code", "country"),
                         ["country", "production_type"], "value")
    return (hourly_mean(kept, ["country", "production_type"], "value", "mw")
            .select("country", "production_type", "ts", "mw", "n_values"))


def hourly_generation(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute generation by production type per country, averaged per UTC hour."""
    return build_hourly_generation(_payloads(spark, folder, "public_power", "country"))


def build_generation_wide(generation: DataFrame) -> DataFrame:
    """One row per (country, ts) with one column per known production type."""
    names = [name for name, _ in GENERATION_COLUMNS]
    # Grouping runs over every row, so an hour holding only other types still
    # gets its (all NULL) row; rows of other types feed no column.
    wide = (generation.groupBy("country", "ts")
            .pivot("production_type", names)
            .agg(F.first("mw", ignorenulls=True)))
    return wide.select("country", "ts", *[F.col(f"`{name}`").alias(col)
                                          for name, col in GENERATION_COLUMNS])


def generation_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly generation pivoted to one column per production type."""
    return build_generation_wide(hourly_generation(spark, folder))


def market_table(spark: SparkSession, folder: str, country: str | None = None,
                 zone: str | None = None) -> DataFrame:
    """A country's hourly generation mix beside a zone's hourly price on one axis."""
    zone = zone or default_zone(spark, folder)
    if country is None:
        country = zone.split("-")[0].lower()
    gen = (generation_wide(spark, folder).where(F.col("country") == country).drop("country")
           .withColumn("ts", F.date_trunc("second", "ts")))
    price = (hourly_prices(spark, folder).where(F.col("zone") == zone)
             .select(F.date_trunc("second", "ts").alias("ts"), "price"))
    return gen.join(price, "ts", "full").select(
        "ts", *[c for _, c in GENERATION_COLUMNS], "price")


def market_request_plan(spark: SparkSession, folder: str,
                        base_url: str = "https://market-data.example/api",
                        end_date: str | None = None, start_date: str | None = None) -> DataFrame:
    """One market API request per known area: price per bidding zone, generation
    per country, over [start_date, end_date].

    ``end_date`` defaults to the run date, taken as the UTC date of the latest
    stored market fetch so that reruns plan the same requests; ``start_date``
    defaults to 400 days before it. A start after the end is an error.
    """
    if end_date is None:
        last = read_table(spark, folder, "market_payloads").agg(
            F.max(F.to_date("fetched_at")).alias("d")).first()["d"]
    else:
        last = dt.date.fromisoformat(end_date)
    last = last or dt.datetime.now(dt.timezone.utc).date()
    first = dt.date.fromisoformat(start_date) if start_date else last - dt.timedelta(days=400)
    if first > last:
        raise ValueError(f"start_date {first} is after end_date {last}")
    start, end = F.lit(first), F.lit(last)
    zone = F.col("kind") == "bidding_zone"
    plan = (read_table(spark, folder, "market_areas")
            .select("area_code", "kind",
                    F.when(zone, F.lit("price")).otherwise(F.lit("public_power")).alias("endpoint"),
                    start.alias("start_date"), end.alias("end_date")))
    url = F.concat(F.lit(base_url),
                   F.when(zone, F.lit("/price?bzn=")).otherwise(F.lit("/public_power?country=")),
                   F.col("area_code"),
                   F.lit("&start="), F.date_format("start_date", "yyyy-MM-dd"),
                   F.lit("&end="), F.date_format("end_date", "yyyy-MM-dd"))
    return plan.select("area_code", "endpoint", "start_date", "end_date", url.alias("url"))


def validate_market_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested area text checked against the known areas."""
    payloads = read_table(spark, folder, "market_payloads")
    areas = read_table(spark, folder, "market_areas")
    requested = payloads.groupBy(F.col("area").alias("requested")).agg(
        F.count(F.lit(1)).alias("n_payloads"))
    known = areas.select("area_code", "area_name", "kind", F.lower("area_code").alias("_key"))
    out = (requested.withColumn("_key", F.lower(trimmed(F.col("requested"))))
           .join(F.broadcast(known), "_key", "left"))
    return out.select("requested", "area_code", "area_name", "kind",
                      F.col("area_code").isNotNull().alias("accepted"),
                      F.coalesce(F.col("requested") == F.col("area_code"), F.lit(False))
                      .alias("exact"),
                      "n_payloads")


def price_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Mean zone price per day, week, month and year; empty periods kept as missing."""
    prices = hourly_prices(spark, folder).where(F.col("price").isNotNull())
    return resample_mean(prices, ["zone"], "price").select(
        "zone", "freq", "period_end", "price", "n_hours")


def daily_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily zone prices with German-format display text and a euro sign."""
    daily = price_resample_freq(spark, folder, "day")
    return daily.select("zone", F.col("period_end").alias("day"), "price",
                        german_money(F.col("price")).alias("price_text"))


def price_resample_freq(spark: SparkSession, folder: str, freq: str) -> DataFrame:
    prices = hourly_prices(spark, folder).where(F.col("price").isNotNull())
    return resample_mean(prices, ["zone"], "price", [freq])


def price_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, extremes and exact quartiles per zone."""
    prices = hourly_prices(spark, folder).where(F.col("price").isNotNull())
    q = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (prices.groupBy("zone")
            .agg(F.count("price").alias("n"), F.avg("price").alias("mean"),
                 F.stddev_samp("price").alias("std"), F.min("price").alias("min"),
                 q.alias("_q"), F.max("price").alias("max"))
            .select("zone", "n", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max"))


def market_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of hourly prices per zone and Monday-to-Sunday week."""
    from gridcast.functions.timefmt import week_end
    prices = hourly_prices(spark, folder).where(F.col("price").isNotNull())
    return (prices.groupBy("zone", week_end(F.to_date("ts")).alias("week_end"))
            .agg(F.stddev_samp("price").alias("std_price"),
                 F.count("price").alias("n_hours")))


def prices_on_weekday(spark: SparkSession, folder: str, d: int = 1) -> DataFrame:
    """Hourly zone prices falling on ISO weekday ``d`` (1 Monday ... 7 Sunday)."""
    if not isinstance(d, int) or isinstance(d, bool) or not 1 <= d <= 7:
        raise ValueError(f"weekday must be an ISO day from 1 to 7, got {d!r}")
    prices = hourly_prices(spark, folder)
    return (prices.where(iso_weekday(F.col("ts")) == d)
            .withColumn("weekday", day_name(F.col("ts"))))


def trailing_week(spark: SparkSession, folder: str, k: int = 0) -> DataFrame:
    """Per zone, the hourly prices of the week ending ``k`` weeks before its latest hour."""
    if k < 0:
        raise ValueError("k must be >= 0")
    from pyspark.sql import Window
    prices = hourly_prices(spark, folder)
    last = F.max("ts").over(Window.partitionBy("zone"))
    hi = F.col("_m") - F.expr(f"INTERVAL {7 * k} DAYS")
    lo = hi - F.expr("INTERVAL 7 DAYS")
    return (prices.withColumn("_m", last)
            .where((F.col("ts") >= lo) & (F.col("ts") <= hi))
            .select("zone", "ts", "price", "n_values"))


def local_time_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly zone prices with Central European wall-clock time for display."""
    prices = hourly_prices(spark, folder)
    local = local_wall_clock(F.col("ts"))
    return prices.select("zone", "ts", "price", local.alias("local_ts"),
                         F.to_date(local).alias("local_date"),
                         utc_offset_hours(F.col("ts")).alias("utc_offset_h"))


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw weather or market payload that cannot be decoded, with the reason."""
    from gridcast.sources.weather_payloads import classify_weather_payloads, weather_rejects
    weather = weather_rejects(classify_weather_payloads(
        read_table(spark, folder, "weather_payloads")))
    market = market_rejects(classify_market_payloads(read_table(spark, folder, "market_payloads")))
    return (weather.select(F.lit("weather_payloads").alias("source_table"), "*")
            .unionByName(market.select(F.lit("market_payloads").alias("source_table"), "*"))
            .select("source_table", "fetch_id", "endpoint", "status", "fetched_at", "reason"))


RENEWABLES = ("solar", "wind_onshore", "wind_offshore")


def build_residual_load(wide: DataFrame) -> DataFrame:
    """Load minus solar and wind generation per country and hour, the demand
    the dispatchable plants must cover; NULL when load or any renewable type that
    the country reports is missing. A type it never reports counts as 0."""
    ever = wide.groupBy("country").agg(*[F.count(c).alias(f"_{c}") for c in RENEWABLES])
    wide = wide.join(ever, "country").withColumns(
        {c: F.when(F.col(f"_{c}") == 0, 0.0).otherwise(F.col(c)) for c in RENEWABLES})
    residual = F.col("load") - sum((F.col(c) for c in RENEWABLES[1:]), F.col(RENEWABLES[0]))
    renewable_share = F.when(F.col("load") > 0, (F.col("load") - residual) / F.col("load"))
    return wide.select("country", "ts", "load", "solar", "wind_onshore", "wind_offshore",
                       residual.alias("residual_load"), renewable_share.alias("renewable_share"))


def residual_load_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly residual load per country from the generation payloads."""
    return build_residual_load(generation_wide(spark, folder))


def build_capture_prices(prices: DataFrame, generation: DataFrame) -> DataFrame:
    """Per zone, production type and UTC month: the output-weighted price beside the plain mean.

    A zone belongs to the country its code begins with. Only hours with both a
    price and an output count.
    """
    country = F.lower(F.split_part("zone", F.lit("-"), F.lit(1)))
    priced = prices.where(F.col("price").isNotNull()).select("zone", "ts", "price", country.alias("country"))
    output = generation.where(F.col("mw").isNotNull()).select(F.lower("country").alias("country"), "ts",
                                                              "production_type", "mw")
    sums = (priced.join(output, ["country", "ts"])
            .groupBy("zone", "production_type", F.trunc("ts", "month").alias("month"))
            .agg(F.count("*").alias("n_hours"), F.sum("mw").alias("energy_mwh"), F.avg("price").alias("mean_price"),
                 F.sum(F.col("mw") * F.col("price")).alias("earned")))
    return (sums.withColumn("capture_price", F.when(F.col("energy_mwh") != 0, F.col("earned") / F.col("energy_mwh")))
                .withColumn("capture_rate", F.when(F.col("mean_price") != 0, F.col("capture_price") / F.col("mean_price")))
                .drop("earned"))


def capture_prices(spark: SparkSession, folder: str) -> DataFrame:
    """What each kind of generation earns per zone and month, against the mean price."""
    return build_capture_prices(hourly_prices(spark, folder), hourly_generation(spark, folder))
