"""The central hourly feature table and what is derived from it.

``build_feature_table`` stitches the national history to the national
forecast and full-joins one bidding zone's hourly price. ``prepare_model_table``
adds calendar flags, the winsorized target and the default envelopes. The
other jobs are audits and row windows used by forecasting and evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from gridcast.functions.timefmt import day_name, is_weekend, local_wall_clock
from gridcast.operators.profiles import peak_profile, wind_band, wind_scenario
from gridcast.operators.quality import input_audit, span_report
from gridcast.operators.scalars import attach_one_row
from gridcast.operators.scaling import MODEL_COLUMNS, apply_scaler, fit_scaler
from gridcast.operators.sequences import TARGET, last_rows_before, preceding_windows, sequence_samples
from gridcast.operators.winsorize import winsorize
from gridcast.plans import market, weather
from gridcast.session import materialize, scratch_path
from gridcast.sources.tables import read_table

FEATURE_COLUMNS = ["ts", "source", "temperature", "wind_speed", "wind_speed_80m",
                   "wind_speed_120m", "sunshine_s", "gti", "sun_weight", "wind_weight",
                   "sunshine_weighted", "gti_weighted", "wind_weighted", "price"]
MODEL_TABLE_COLUMNS = ["ts", "source", "gti_weighted", "wind_weighted", "sunshine_weighted",
                       "price", "weekday", "is_weekend", "month", "hour", "price_winsorized",
                       "gti_peak", "gti_sim", "sunshine_sim", "wind_min", "wind_max", "wind_sim"]
# Default what-if settings of the prepared table.
DEFAULT_SUN_SCALE = 0.6
DEFAULT_WIND_FACTOR = 0.5
# Default forecast setup: origin this many days before the last refresh,
# 52 weeks of training rows, 24-row windows and a 168-hour horizon.
ORIGIN_DAYS_BEFORE_REFRESH = 8
TRAIN_WEEKS = 52
WINDOW_ROWS = 24
HORIZON_HOURS = 168


# --- parameters taken from the data ------------------------------------------------

def default_origin(spark: SparkSession, folder: str) -> dt.datetime:
    """Backtest origin: midnight UTC of the last market refresh, minus eight days."""
    row = read_table(spark, folder, "market_payloads").agg(
        F.date_trunc("day", F.max("fetched_at")).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("no market payloads to take a refresh time from")
    return row["d"] - dt.timedelta(days=ORIGIN_DAYS_BEFORE_REFRESH)


def require_utc_key(df: DataFrame, name: str, ts: str = "ts") -> DataFrame:
    """Fail unless ``ts`` exists and is a zoned (UTC-based) timestamp."""
    field = next((f for f in df.schema.fields if f.name == ts), None)
    if field is None:
        raise ValueError(f"{name}: no time key column {ts!r}")
    if not isinstance(field.dataType, TimestampType):
        raise ValueError(f"{name}: time key {ts!r} is {field.dataType.simpleString()}, "
                         "expected a UTC timestamp")
    return df


# --- feature table ---------------------------------------------------------------------

def build_features(stitched: DataFrame, prices: DataFrame) -> DataFrame:
    """Full outer join of the stitched weather and one zone's hourly prices on ts."""
    require_utc_key(stitched, "weather")
    require_utc_key(prices, "price")
    return (stitched.join(prices.select("ts", "price"), "ts", "full")
            .select(*FEATURE_COLUMNS))


def feature_rows(spark: SparkSession, folder: str, zone: str | None = None) -> DataFrame:
    """The feature table of one bidding zone, without writing it."""
    return build_features(weather.stitch_history_forecast(spark, folder),
                          market.zone_prices(spark, folder, zone or market.default_zone(spark, folder)))


def build_feature_table(spark: SparkSession, folder: str, zone: str | None = None,
                        output: str | None = None) -> DataFrame:
    """The central hourly feature table for one bidding zone.

    It is written to ``output``, by default a new folder under the checkpoint
    folder, and the written copy returned. An audit of the inputs goes to ``output`` with "-audit" at its end.
    """
    zone, output = zone or market.default_zone(spark, folder), output or scratch_path(spark, "features")
    table = feature_rows(spark, folder, zone)
    table.write.mode("errorifexists").parquet(output)
    forecast = weather.decoded_forecast_rows(spark, folder).where(F.col("ts").isNotNull())
    prices = market.zone_prices(spark, folder, zone).where(F.col("price").isNotNull()).withColumn("zone", F.lit(zone))
    (input_audit(read_table(spark, folder, "weather_archive"), "weather_archive", "site_id")
     .unionByName(input_audit(forecast, "weather_forecast", "site_id"))
     .unionByName(input_audit(prices, "prices", "zone")).write.parquet(f"{output}-audit"))
    return spark.read.schema(table.schema).parquet(output)


def feature_freshness(spark: SparkSession, folder: str, zone: str | None = None) -> DataFrame:
    """Where history ends, where the forecast begins and where prices end."""
    table = feature_rows(spark, folder, zone)
    return table.agg(
        F.min(F.when(F.col("source") == "forecast", F.col("ts"))).alias("first_forecast_ts"),
        F.max(F.when(F.col("source") == "history", F.col("ts"))).alias("last_history_ts"),
        F.max(F.when(F.col("price").isNotNull(), F.col("ts"))).alias("last_price_ts"),
        F.count(F.lit(1)).alias("n_rows"))


def _audit_row(df: DataFrame, name: str) -> DataFrame:
    spans = span_report(df.withColumn("_one", F.lit(1)), ["_one"])
    counts = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_one", F.lit(1))
    return (counts.join(spans, "_one", "left")
            .select(F.lit(name).alias("input_name"), "n_rows",
                    (F.col("n_rows") - F.coalesce("present_hours", F.lit(0))).alias("n_removed"),
                    "first_ts", "last_ts", "missing_hours"))


def feature_audit(spark: SparkSession, folder: str, zone: str | None = None) -> DataFrame:
    """Size, repeated hours, span and missing hours of each feature-table input."""
    zone = zone or market.default_zone(spark, folder)
    history = materialize(weather.national_weather_history(spark, folder))
    forecast = materialize(weather.forecast_series(spark, folder))
    prices = materialize(market.zone_prices(spark, folder, zone))
    table = build_features(weather.build_stitched(history, forecast), prices)
    overlap = (forecast.select("ts").distinct()
               .join(history.select("ts").distinct(), "ts")
               .agg(F.count(F.lit(1)).alias("overlap_hours"))
               .withColumn("input_name", F.lit("forecast")))
    rows = (_audit_row(history, "history")
            .unionByName(_audit_row(forecast, "forecast"))
            .unionByName(_audit_row(prices.where(F.col("price").isNotNull()), "price"))
            .unionByName(_audit_row(table, "features")))
    return (rows.join(overlap, "input_name", "left")
            .select("input_name", "n_rows", "n_removed", "first_ts", "last_ts",
                    "missing_hours", "overlap_hours"))


def per_zone(series: DataFrame, prices: DataFrame) -> DataFrame:
    """The hourly ``series`` once for every zone in ``prices``: each zone's hours are listed and
    joined to the series by hour."""
    bounds = series.agg(F.date_trunc("hour", F.min("ts")).alias("_lo"), F.max("ts").alias("_hi"))
    hours = attach_one_row(prices.select("zone").distinct(), bounds).select(
        "zone", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    return hours.join(series, "ts")


def zone_weather_price_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """For every bidding zone with prices and every hour: national weather and price.

    Hours with a price but no weather, or the reverse, stay with what they have.
    """
    history = weather.national_weather_history(spark, folder).select(
        "ts", "gti_weighted", "wind_weighted", "sunshine_weighted", "temperature")
    prices = materialize(market.hourly_prices(spark, folder).select("zone", "ts", "price"))
    return (per_zone(materialize(history), prices).join(prices, ["zone", "ts"], "full")
            .select("zone", "ts", "gti_weighted", "wind_weighted", "sunshine_weighted",
                    "temperature", "price"))


def transition_window(spark: SparkSession, folder: str, zone: str | None = None) -> DataFrame:
    """Feature rows from seven days before to seven days after the first forecast hour."""
    table = materialize(feature_rows(spark, folder, zone))
    t0 = table.agg(F.min(F.when(F.col("source") == "forecast", F.col("ts"))).alias("_t0"))
    week = F.expr("INTERVAL 7 DAYS")
    return (attach_one_row(table, t0)
            .where((F.col("ts") >= F.col("_t0") - week) & (F.col("ts") <= F.col("_t0") + week))
            .select("ts", "source", "gti_weighted", "wind_weighted", "sunshine_s",
                    "temperature", "price"))


def evaluation_window(spark: SparkSession, folder: str, zone: str | None = None,
                      day: dt.date | None = None, rows: int = HORIZON_HOURS) -> DataFrame:
    """The first ``rows`` feature rows from the first hour of local (Berlin) day ``day``."""
    zone = zone or market.default_zone(spark, folder)
    day = day or default_origin(spark, folder).date()
    table = materialize(feature_rows(spark, folder, zone))
    return first_rows_of_local_day(table, day, rows).select(
        "ts", "price", "gti_weighted", "wind_weighted")


def first_rows_of_local_day(df: DataFrame, day: dt.date, rows: int, keys=()) -> DataFrame:
    """Per series: the first ``rows`` rows by ts from the first ts on local ``day``."""
    from pyspark.sql import Window
    local_day = F.to_date(local_wall_clock(F.col("ts")))
    t0 = (df.where(local_day == F.lit(day)).groupBy(*keys).agg(F.min("ts").alias("_t0")))
    joined = df.join(F.broadcast(t0), list(keys)) if keys else attach_one_row(df, t0)
    w = Window.partitionBy(*(list(keys) or [F.lit(0)])).orderBy("ts")
    return (joined.where(F.col("ts") >= F.col("_t0"))
            .withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= rows).drop("_r", "_t0"))


# --- model table ---------------------------------------------------------------------

def build_model_table(features: DataFrame, sun_scale: float = DEFAULT_SUN_SCALE,
                      wind_factor: float = DEFAULT_WIND_FACTOR, keys=()) -> DataFrame:
    """Calendar flags, winsorized target and default envelopes on the feature table.

    ``keys`` name the series (for example ``zone``) when ``features`` holds
    several; bounds and envelopes are then fitted per series. The feature table
    (one row per series and hour) is read by four branches, so it is
    materialized once first.
    """
    keys = list(keys)
    features = materialize(features)
    base = features.select(
        *keys, "ts", "source", "gti_weighted", "wind_weighted", "sunshine_weighted", "price",
        day_name(F.col("ts")).alias("weekday"), is_weekend(F.col("ts")).alias("is_weekend"),
        F.month("ts").alias("month"), F.hour("ts").alias("hour"))
    base = winsorize(base, keys, "price", "price_winsorized")
    if keys:
        peak = F.coalesce(F.max(F.when(F.col("gti_weighted") > 0.1, F.col("gti_weighted"))),
                          F.lit(0.0))
        profile = features.groupBy(*keys, F.month("ts").alias("month"),
                                   F.hour("ts").alias("hour")).agg(peak.alias("gti_peak"))
        qs = F.percentile("wind_weighted", F.array(F.lit(0.0001), F.lit(0.999)))
        band = (features.where(F.col("wind_weighted").isNotNull())
                .groupBy(*keys, F.hour("ts").alias("hour")).agg(qs.alias("_q"))
                .select(*keys, "hour", F.col("_q")[0].alias("wind_min"),
                        F.col("_q")[1].alias("wind_max")))
    else:
        profile = peak_profile(features, "month").select("month", "hour", "gti_peak")
        band = wind_band(features).select("hour", "wind_min", "wind_max")
    out = (base.join(F.broadcast(profile), [*keys, "month", "hour"], "left")
           .join(F.broadcast(band), [*keys, "hour"], "left")
           .withColumn("gti_sim", F.lit(sun_scale) * F.col("gti_peak"))
           .withColumn("sunshine_sim", F.lit(sun_scale) * F.col("sunshine_weighted"))
           .withColumn("wind_sim", F.col("wind_min")
                       + F.lit(wind_factor) * (F.col("wind_max") - F.col("wind_min"))))
    return out.select(*keys, *MODEL_TABLE_COLUMNS)


def build_zone_features(stitched: DataFrame, prices: DataFrame) -> DataFrame:
    """Feature tables of all zones with prices at once, keyed by ``zone``."""
    prices = prices.select("zone", "ts", "price")
    return (per_zone(stitched, prices).join(prices, ["zone", "ts"], "full")
            .select("zone", *FEATURE_COLUMNS))


def zone_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared model table of every bidding zone with prices, keyed by zone."""
    stitched = materialize(weather.stitch_history_forecast(spark, folder))
    prices = materialize(market.hourly_prices(spark, folder))
    features = build_zone_features(stitched, prices)
    return materialize(build_model_table(features, keys=["zone"]))


def prepare_model_table(spark: SparkSession, folder: str, zone: str | None = None,
                        output: str | None = None) -> DataFrame:
    """Feature table plus calendar flags, winsorized target and default envelopes.

    The prepared table is written to ``output``, by default a new folder under
    the checkpoint folder, and read back.
    """
    table, output = build_model_table(feature_rows(spark, folder, zone)), output or scratch_path(spark, "model-table")
    table.write.mode("errorifexists").parquet(output)
    return spark.read.schema(table.schema).parquet(output)


def winsorize_prices(spark: SparkSession, folder: str, lower_limit: float = 0.002,
                     upper_limit: float = 0.002) -> DataFrame:
    """Clamp each zone's extreme hourly prices by order statistics into a new column."""
    prices = materialize(market.hourly_prices(spark, folder).select("zone", "ts", "price"))
    return (winsorize(prices, ["zone"], "price", "price_winsorized", lower_limit, upper_limit,
                      keep_bounds=True)
            .select("zone", "ts", "price", "price_winsorized", "lower", "upper"))


# --- envelopes and scenarios --------------------------------------------------------------

def peak_profile_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Largest weighted irradiance per month and hour of day, pooled over years."""
    return peak_profile(weather.stitch_history_forecast(spark, folder), "month").select(
        "month", "hour", "gti_peak", "profile_pos")


def peak_profile_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Largest weighted irradiance per ISO week and hour of day, pooled over years."""
    return peak_profile(weather.stitch_history_forecast(spark, folder), "week").select(
        "week", "hour", "gti_peak", "profile_pos")


def wind_band_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day, the near-minimum and near-maximum of weighted wind."""
    return wind_band(weather.stitch_history_forecast(spark, folder))


def wind_band_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The wind band with bounded-memory approximate quantiles."""
    return wind_band(weather.stitch_history_forecast(spark, folder), exact=False)


def build_scenario_grid(stitched: DataFrame, scenarios: DataFrame, as_of) -> DataFrame:
    """One row per (scenario, hour) with scenario-modified weighted sun and wind."""
    return scenario_weather(stitched, scenarios, as_of).drop("start")


def scenario_weather(stitched: DataFrame, scenarios: DataFrame, as_of, period: str = "month") -> DataFrame:
    """The scenario grid with each scenario's ``start``; ``period`` (month or week)
    is the calendar slot of the solar envelope.

    Scenario hours come from generating each scenario's hour range and
    equi-joining it to the series on ts, so no row pairing is left to a cross
    product; the envelopes are joined by calendar slot.
    """
    stitched = materialize(stitched)
    profile = peak_profile(stitched, period).select(period, "hour", "gti_peak")
    band = wind_band(stitched).select("hour", "wind_min", "wind_max")
    slot = F.month("ts") if period == "month" else F.weekofyear("ts")
    series = (stitched.select("ts", "gti_weighted", "wind_weighted", "sunshine_weighted",
                              slot.alias(period), F.hour("ts").alias("hour"))
              .join(F.broadcast(profile), [period, "hour"], "left")
              .join(F.broadcast(band), "hour", "left"))
    bounds = stitched.agg(F.date_trunc("hour", F.min("ts")).alias("_lo"), F.max("ts").alias("_hi"))
    default_start = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 7 DAYS")
    scenario_hours = (attach_one_row(scenarios, bounds)
                      .select("scenario_id", "sun_scale", "wind_factor",
                              F.coalesce("start_ts", default_start).alias("_start"),
                              F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR")))
                              .alias("ts")))
    grid = scenario_hours.join(series, "ts")
    gti_sim = F.col("sun_scale") * F.col("gti_peak")
    wind_sim = wind_scenario(F.col("wind_min"), F.col("wind_max"), F.col("wind_factor"))
    after = F.col("ts") >= F.col("_start")
    return grid.select(
        "scenario_id", "ts", F.col("_start").alias("start"),
        F.when(after, gti_sim).otherwise(F.col("gti_weighted")).alias("gti_weighted_sc"),
        F.when(after, wind_sim).otherwise(F.col("wind_weighted")).alias("wind_weighted_sc"),
        gti_sim.alias("gti_sim"),
        (F.col("sun_scale") * F.col("sunshine_weighted")).alias("sunshine_sim"),
        wind_sim.alias("wind_sim"))


def scenario_feature_grid(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every what-if scenario applied to the stitched national series."""
    from gridcast.plans.audits import default_as_of
    as_of = as_of or default_as_of(spark, folder)
    return build_scenario_grid(weather.stitch_history_forecast(spark, folder),
                               read_table(spark, folder, "scenarios"), as_of)


# --- scaling and row windows -------------------------------------------------------------

def _model_rows(spark, folder, zone):
    return materialize(build_model_table(feature_rows(spark, folder, zone)))


def _scaled(spark, folder, zone, origin, kind):
    zone = zone or market.default_zone(spark, folder)
    origin = origin or default_origin(spark, folder)
    rows = _model_rows(spark, folder, zone)
    fitted = fit_scaler(rows, MODEL_COLUMNS, kind, before=origin)
    return (apply_scaler(rows, fitted, MODEL_COLUMNS)
            .select("ts", *[f"{c}_s" for c in MODEL_COLUMNS]))


def minmax_scaler(spark: SparkSession, folder: str, zone: str | None = None,
                  origin=None) -> DataFrame:
    """Min-max scaling fitted on rows before the origin, applied to all rows."""
    return _scaled(spark, folder, zone, origin, "minmax")


def standard_scaler(spark: SparkSession, folder: str, zone: str | None = None,
                    origin=None) -> DataFrame:
    """Standard scaling fitted on rows before the origin, applied to all rows."""
    return _scaled(spark, folder, zone, origin, "standard")


def require_origin_row(rows: DataFrame, origin) -> None:
    """Fail when the series has no row at the forecast origin."""
    if rows.where(F.col("ts") == F.lit(origin)).limit(1).count() == 0:
        raise ValueError(f"no feature row at the forecast origin {origin}")


def build_training_window(rows: DataFrame, origin, weeks: int = TRAIN_WEEKS) -> DataFrame:
    return last_rows_before(rows, origin, weeks * 168).select(
        "ts", "gti_weighted", "wind_weighted", "is_weekend", TARGET)


def training_window(spark: SparkSession, folder: str, zone: str | None = None, origin=None,
                    weeks: int = TRAIN_WEEKS) -> DataFrame:
    """Up to ``weeks`` x 168 model rows just before the forecast origin."""
    zone = zone or market.default_zone(spark, folder)
    origin = origin or default_origin(spark, folder)
    rows = _model_rows(spark, folder, zone)
    require_origin_row(rows, origin)
    return build_training_window(rows, origin, weeks)


def training_samples(spark: SparkSession, folder: str, zone: str | None = None, origin=None,
                     L: int = WINDOW_ROWS, h: int = 1) -> DataFrame:
    """The training window cut into (24 feature rows, target h rows later) samples."""
    window = training_window(spark, folder, zone, origin)
    return sequence_samples(window, L, h)


def inference_windows(spark: SparkSession, folder: str, zone: str | None = None, origin=None,
                      L: int = WINDOW_ROWS, H: int = HORIZON_HOURS) -> DataFrame:
    """For each horizon hour, the 24 feature rows just before it."""
    zone = zone or market.default_zone(spark, folder)
    origin = origin or default_origin(spark, folder)
    return preceding_windows(_model_rows(spark, folder, zone), origin, L, H)


def build_result_frame(rows: DataFrame, origin, context: int = WINDOW_ROWS,
                       horizon: int = HORIZON_HOURS) -> DataFrame:
    """24 context rows and up to 168 horizon rows with unscaled features and
    ``real``; ``offset`` counts rows from the origin (negative before it)."""
    from pyspark.sql import Window
    before = (rows.where(F.col("ts") < F.lit(origin))
              .withColumn("offset", (-F.row_number().over(
                  Window.partitionBy(F.lit(0)).orderBy(F.col("ts").desc()))).cast("int"))
              .where(F.col("offset") >= -context))
    after = (rows.where(F.col("ts") >= F.lit(origin))
             .withColumn("offset", (F.row_number().over(
                 Window.partitionBy(F.lit(0)).orderBy("ts")) - 1).cast("int"))
             .where(F.col("offset") < horizon))
    return before.unionByName(after).select(
        "ts", "offset", "gti_weighted", "wind_weighted", "is_weekend",
        F.col(TARGET).alias("real"))


def forecast_result_frame(spark: SparkSession, folder: str, zone: str | None = None,
                          origin=None) -> DataFrame:
    """A forecast result with the seasonal-naive stand-in: the target 168 hours earlier."""
    zone = zone or market.default_zone(spark, folder)
    origin = origin or default_origin(spark, folder)
    rows = _model_rows(spark, folder, zone)
    frame = build_result_frame(rows, origin)
    earlier = rows.select((F.col("ts") + F.expr("INTERVAL 168 HOURS")).alias("ts"),
                          F.col(TARGET).alias("_naive"))
    return (frame.join(earlier, "ts", "left")
            .withColumn("prediction", F.when(F.col("offset") >= 0, F.col("_naive")))
            .drop("_naive"))


def block_plan(spark: SparkSession, folder: str, zone: str | None = None, origin=None,
               H: int = HORIZON_HOURS, first_block: int = 24, block: int = 24,
               initial: int = 50, decay: int = 10, floor: int = 20) -> DataFrame:
    """Blocks of a blockwise forecast and the training epochs of each."""
    zone = zone or market.default_zone(spark, folder)
    origin = origin or default_origin(spark, folder)
    table = feature_rows(spark, folder, zone)
    horizon = (table.where(F.col("ts") >= F.lit(origin))
               .agg(F.least(F.count(F.lit(1)), F.lit(H)).cast("int").alias("_h")))
    return plan_blocks(horizon, first_block, block, initial, decay, floor)


def plan_blocks(horizon: DataFrame, first_block: int = 24, block: int = 24, initial: int = 50,
                decay: int = 10, floor: int = 20) -> DataFrame:
    """Block rows for a one-row table holding the horizon length ``_h``."""
    n_blocks = F.when(F.col("_h") <= 0, F.lit(0)).when(F.col("_h") <= first_block, F.lit(1)) \
                .otherwise(1 + F.ceil((F.col("_h") - first_block) / F.lit(block)).cast("int"))
    numbers = F.when(n_blocks > 0, F.sequence(F.lit(1), n_blocks)).otherwise(
        F.array().cast("array<int>"))
    blocks = horizon.select("_h", F.explode(numbers).alias("block_no"))
    start = F.when(F.col("block_no") == 1, F.lit(0)).otherwise(
        F.lit(first_block) + (F.col("block_no") - 2) * block)
    end = F.least(F.when(F.col("block_no") == 1, F.lit(first_block))
                  .otherwise(start + block), F.col("_h"))
    return blocks.select(
        F.col("block_no").cast("int").alias("block_no"),
        start.cast("int").alias("start_offset"), end.cast("int").alias("end_offset"),
        (end - start).cast("int").alias("n_hours"),
        F.greatest(F.lit(floor), F.lit(initial) - (F.col("block_no") - 1) * decay)
        .cast("int").alias("epochs"))
