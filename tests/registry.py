"""Queries with a DuckDB reference: name -> job(spark, folder)."""

from gridcast.plans import market, weather

JOBS = {
    "archive_snapshot": weather.archive_snapshot,
    "national_weather_history": weather.national_weather_history,
    "hourly_prices": market.hourly_prices,
    "hourly_generation": market.hourly_generation,
    "validate_market_areas": market.validate_market_areas,
    "price_summary_stats": market.price_summary_stats,
    "market_volatility": market.market_volatility,
    "prices_on_weekday": market.prices_on_weekday,
    "trailing_week": market.trailing_week,
    "local_time_prices": market.local_time_prices,
    "price_resample": market.price_resample,
    "daily_price_report": market.daily_price_report,
}

from gridcast.plans import audits

JOBS.update({
    "site_high_water": audits.site_high_water,
    "backfill_plan": audits.backfill_plan,
    "archive_duplicate_report": audits.archive_duplicate_report,
    "archive_gap_report": audits.archive_gap_report,
    "missing_site_hours": audits.missing_site_hours,
    "coordinate_drift_report": audits.coordinate_drift_report,
    "fetch_status_report": audits.fetch_status_report,
    "weight_audit": audits.weight_audit,
})

JOBS.update({
    "decode_history_payloads": weather.decode_history_payloads,
    "decode_forecast_payloads": weather.decode_forecast_payloads,
    "decode_archive_payloads": weather.decode_archive_payloads,
    "national_weather_forecast": weather.national_weather_forecast,
    "stitch_history_forecast": weather.stitch_history_forecast,
    "payload_rejects": market.payload_rejects,
    "region_hourly_means": weather.region_hourly_means_job,
    "regional_weighted_features": weather.regional_weighted_features,
    "regional_weather_daily": weather.regional_weather_daily,
})

from gridcast.plans import features

JOBS.update({
    "build_feature_table": features.build_feature_table,
    "feature_freshness": features.feature_freshness,
    "zone_weather_price_hourly": features.zone_weather_price_hourly,
    "transition_window": features.transition_window,
    "prepare_model_table": features.prepare_model_table,
    "winsorize_prices": features.winsorize_prices,
    "peak_profile_monthly": features.peak_profile_monthly,
    "peak_profile_weekly": features.peak_profile_weekly,
    "wind_band": features.wind_band_job,
    "scenario_feature_grid": features.scenario_feature_grid,
})

from gridcast.plans import evaluation

JOBS.update({
    "error_metrics": evaluation.error_metrics,
    "model_scorecard": evaluation.model_scorecard,
    "loss_summary": evaluation.loss_summary,
    "comparison_table": evaluation.comparison_table,
})

JOBS.update({
    "minmax_scaler": features.minmax_scaler,
    "standard_scaler": features.standard_scaler,
    "training_window": features.training_window,
    "training_samples": features.training_samples,
    "inference_windows": features.inference_windows,
    "forecast_result_frame": features.forecast_result_frame,
    "block_plan": features.block_plan,
    "evaluation_window": features.evaluation_window,
    "feature_audit": features.feature_audit,
})

from gridcast.plans import workbooks

JOBS.update({
    "annual_shares": workbooks.annual_shares,
    "generation_mix": workbooks.generation_mix,
    "generation_wide": market.generation_wide,
    "market_table": market.market_table,
    "market_request_plan": market.market_request_plan,
    "compact_archive": weather.compact_archive,
})

from gridcast.streaming import archive_refresh as refresh

JOBS.update({
    "archive_refresh": refresh.archive_refresh,
})

JOBS.update({
    "site_daily_completeness": audits.site_daily_completeness,
    "residual_load_hourly": market.residual_load_hourly,
})

from gridcast.plans import nightly

JOBS.update({
    "capture_prices": market.capture_prices,
    "nightly_refresh": nightly.nightly_refresh,
    "weather_forecast_accuracy": evaluation.weather_forecast_accuracy,
})

from gridcast.plans import fetching

JOBS.update({
    "weather_fetch": fetching.weather_fetch,
})
