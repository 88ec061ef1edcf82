"""Registry of the jobs available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sirengrid.plans import (
    clusters,
    collisions,
    demand,
    forecasts,
    frame_upkeep,
    full_run,
    incidents,
    influences,
    ingest,
    maps,
    predictions,
    preparation,
    quality,
    response,
    revisions,
    training,
    zone_trends,
)
from sirengrid.streaming import bursts, calls, matching, monitors

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        preparation.crash_zone_counts,
        preparation.call_response_times,
        preparation.call_shards,
        preparation.zoned_calls,
        preparation.calls_with_weather,
        preparation.training_frame,
        preparation.staged_training_frame,
        ingest.crash_files_ingest,
        ingest.calls_typed_load,
        ingest.agency_calls_union,
        ingest.typed_snapshot,
        incidents.call_point_repair,
        incidents.incident_call_linking,
        quality.call_quarantine,
        quality.crash_screening,
        quality.input_profile,
        quality.weather_calendar_audit,
        quality.feature_drift,
        quality.delivery_lateness,
        revisions.weather_source_merge,
        revisions.crash_counts_upsert,
        frame_upkeep.frame_late_refresh,
        frame_upkeep.frame_backfill_resume,
        response.event_class_summary,
        response.zip_response_profile,
        response.response_cap_impact,
        response.hour_of_week_response,
        response.call_stage_times,
        response.arrival_curve,
        influences.feature_correlations,
        influences.weather_response_bands,
        influences.crash_load_response,
        influences.zone_feature_effects,
        influences.dispatch_load_response,
        zone_trends.zone_rolling_response,
        zone_trends.zone_year_change,
        zone_trends.zone_mean_baseline,
        zone_trends.zone_credible_ranking,
        maps.geodesic_grid,
        maps.borough_income_heatmap,
        maps.zone_activity_grid,
        maps.response_heat_matrix,
        maps.geodesic_square_corners,
        maps.borough_response_income,
        maps.geodesic_cell_response,
        maps.grid_resolution_sweep,
        maps.zone_neighbour_smoothing,
        maps.zone_map_layer,
        collisions.crash_hotspots,
        collisions.nearest_crash_match,
        collisions.crash_corridors,
        demand.event_type_dictionary,
        demand.approx_response_quantiles,
        demand.approx_distinct_events,
        demand.approx_frequent_locations,
        clusters.standardized_features,
        clusters.kmeans_clusters,
        clusters.kmeans_k_sweep,
        training.train_response_model,
        training.model_tuning_scores,
        training.model_feature_importance,
        training.feature_group_ablation,
        forecasts.saved_model_scoring,
        forecasts.quarterly_backtest,
        forecasts.zone_prediction_map,
        forecasts.slow_response_risk,
        predictions.prediction_analysis,
        predictions.zone_ranking,
        predictions.linear_weights,
        predictions.prediction_residuals,
        predictions.residual_histogram,
        predictions.prediction_scatter_bins,
        predictions.daily_response_series,
        predictions.segment_error_metrics,
        predictions.prediction_margins,
        full_run.full_run_zone_report,
        monitors.stream_crash_counts,
        monitors.stream_zone_hourly_response,
        monitors.stream_error_monitor,
        calls.stream_training_frame,
        calls.stream_call_upsert,
        calls.stream_model_scoring,
        bursts.stream_zone_bursts,
        matching.stream_crash_call_match,
    )
}
