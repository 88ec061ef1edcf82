"""End-to-end pipeline from raw exports to a ranked zone report, resumable by stage."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sirengrid.functions.grid import CITY_GRID, Grid
from sirengrid.ml.model import DEFAULT_TREES, TreeSettings
from sirengrid.ml.tuning import GridSearch
from sirengrid.operators.calls import (
    CITY_COLUMN_MAPPING,
    CallColumnMapping,
    normalize_call_schema,
)
from sirengrid.operators.crashes import FIRST_YEAR
from sirengrid.operators.frame import SLOW_MINUTES
from sirengrid.operators.weather import build_daily_weather
from sirengrid.plans import preparation
from sirengrid.plans.predictions import store_analysis
from sirengrid.plans.training import store_trained_model
from sirengrid.runtime import run_concurrently
from sirengrid.sources import schemas
from sirengrid.sources.files import Files
from sirengrid.sources.output import Output, open_output
from sirengrid.sources.shards import read_shards
from sirengrid.sources.tables import (
    PARQUET,
    find_export_path,
    read_export_at,
    read_table,
)

INPUTS = ("service_calls", "crashes", "weather_daily")


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a full run. Set `trees` to a `GridSearch` to tune by cross-validation."""

    roles: CallColumnMapping = CITY_COLUMN_MAPPING
    grid: Grid = CITY_GRID
    first_crash_year: int = FIRST_YEAR
    cap: int = SLOW_MINUTES
    trees: TreeSettings | GridSearch = DEFAULT_TREES
    fmt: str = PARQUET


DEFAULT_RUN = RunSettings()


def full_run_zone_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: RunSettings = DEFAULT_RUN,
    calls_path: str | None = None,
    crashes_path: str | None = None,
    weather_path: str | None = None,
) -> DataFrame:
    """Run preparation, training and analysis, and rank the zones by predicted response time.

    Exports are read from `data_dir` unless their paths are given. The exports and column mapping
    are validated before anything is written. Each stage reads the stored output of upstream stages.
    Rerunning with the same `out_dir` skips completed stages and restarts any interrupted stage.
    """
    path_overrides = zip(INPUTS, (calls_path, crashes_path, weather_path), strict=True)
    paths = {
        name: str(path or find_export_path(spark, data_dir, name))
        for name, path in path_overrides
    }
    calls, crashes, weather = (
        read_export_at(spark, path, name) for name, path in paths.items()
    )
    normalize_call_schema(calls, settings.roles)
    out = open_output(spark, out_dir, *paths.values(), fmt=settings.fmt)
    _claim_output_dir(out, {**paths, "settings": repr(settings)})

    def read_stage_table(name: str, schema: StructType) -> DataFrame:
        return read_table(spark, out.path(name), schema)

    def read_stage_shards(name: str, schema: StructType) -> DataFrame:
        return read_shards(spark, out.path(name), schema)

    crash_stages = {
        "crash_counts": lambda: preparation.store_crash_counts(
            out, crashes, settings.first_crash_year, settings.grid
        ),
    }
    call_stages = {
        "usable_calls": lambda: preparation.store_usable_calls(
            out, calls, settings.roles
        ),
        "call_shards": lambda: preparation.store_call_shards(
            out, read_stage_table("usable_calls", schemas.USABLE_CALLS)
        ),
        "zoned_calls": lambda: preparation.store_zoned_calls(
            out,
            read_stage_shards("call_shards", schemas.USABLE_CALLS),
            grid=settings.grid,
        ),
        "calls_with_weather": lambda: preparation.store_calls_with_weather(
            out,
            read_stage_shards("zoned_calls", schemas.ZONED_CALLS),
            build_daily_weather(weather),
        ),
    }
    model_stages = {
        "training_frame": lambda: preparation.store_training_frame(
            out,
            read_stage_shards("calls_with_weather", schemas.CALLS_WITH_WEATHER),
            read_stage_table("crash_counts", schemas.CRASH_COUNTS),
            settings.cap,
        ),
        "training": lambda: store_trained_model(
            out,
            read_stage_table("training_frame", schemas.TRAINING_FRAME),
            settings.trees,
        ),
        "analysis": lambda: store_analysis(
            out, read_stage_table("predictions", schemas.PREDICTIONS)
        ),
    }
    run_concurrently(
        spark,
        lambda: _run_pending_stages(out, crash_stages),
        lambda: _run_pending_stages(out, call_stages),
    )
    _run_pending_stages(out, model_stages)
    return read_stage_table("best_zones", schemas.ZONE_RANKING).select(
        "zone",
        "n_rows",
        "avg_response_time",
        "avg_latitude",
        "avg_longitude",
        "avg_prediction",
        "best_rank",
    )


def _claim_output_dir(out: Output, run_config: dict[str, str]) -> None:
    """Refuse a folder that a run with other inputs or settings has begun to fill."""
    stored_config = Files(out.spark).note_once(
        out.path("stages/run.json"), lambda: run_config
    )
    if stored_config != run_config:
        raise ValueError(
            f"{out.folder} belongs to a run with other inputs or settings: {stored_config}"
        )


def _run_pending_stages(out: Output, stages: dict[str, Callable[[], object]]) -> None:
    """Run the stages in order, skipping those that have a completion marker."""
    files = Files(out.spark)
    for name, run_stage in stages.items():
        marker_path = out.path(f"stages/{name}.json")
        if not files.exists(marker_path):
            run_stage()
            files.commit_note(marker_path, {})
