"""Data quality reports on feed contents and on the records dropped during cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    max_by,
    min_by,
    month,
    posexplode_outer,
    when,
    year,
    zeroifnull,
)

from airloom.domain import (
    HOURS,
    LIVE_HOURS,
    SERIES_KEY,
    SERIES_HOUR_KEY,
    TARGET_CODE,
    VALID_FLAG,
    WEATHER_COLUMNS,
)
from airloom.functions.predicates import all_not_null
from airloom.functions.times import hours_interval, seconds_between, with_date
from airloom.operators.datasets import HistoryPipeline, unpivot_stage_counts
from airloom.operators.features import get_valid_readings, with_features
from airloom.operators.readings import (
    first_readings,
    is_first_reading,
    unpivot_hours,
    with_first_valid,
    with_first_values,
)

STAGES = [
    "air_raw",
    "weather_raw",
    "air_clean",
    "weather_clean",
    "nearest",
    "historical",
    "usable",
    "features",
    "target",
]
MIN_STUCK_HOURS = 12


def get_rejected_readings(wide_df: DataFrame) -> DataFrame:
    """Return the readings that fail validation, with their raw values and the first matching rejection reason."""
    reason = (
        when(~all_not_null(SERIES_KEY), "no_key")
        .when(col("ts").isNull(), "bad_date")
        .when(~col("validacion").eqNullSafe(VALID_FLAG), "not_valid")
        .when(~is_first_reading(), "repeated")
        .when(col("valor").isNull(), "not_number")
        .when(col("valor") < 0, "negative")
    )
    return (
        unpivot_hours(with_first_valid(wide_df))
        .withColumns({"raw_flag": col("validacion"), "reason": reason})
        .select("row_id", "hora", *SERIES_HOUR_KEY, "raw_value", "raw_flag", "reason")
        .filter(col("reason").isNotNull())
    )


def build_series_inventory(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Return each series' time range, distinct hour count and ``has_model`` flag.

    Expects at most one row per series in ``models``.
    """
    series_stats = (
        with_date(readings)
        .groupBy(*SERIES_KEY, "ts_date")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            _count_distinct_hours().alias("n_hours"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_hours").alias("n_hours"),
        )
    )
    return series_stats.join(models, SERIES_KEY, "left").select(
        *series_stats.columns, col("model_id").isNotNull().alias("has_model")
    )


def summarize_reading_revisions(
    feed: DataFrame, live_hours: int = LIVE_HOURS
) -> DataFrame:
    """Report the first and last snapshot with a valid reading per series and hour, and how the value changed."""
    versions = first_readings(feed)
    ts, first_seen = col("ts"), F.min("snapshot_ts")
    return versions.groupBy(*SERIES_HOUR_KEY).agg(
        first_seen.alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        count("*").alias("n_snapshots"),
        min_by("valor", "snapshot_ts").alias("first_valor"),
        max_by("valor", "snapshot_ts").alias("last_valor"),
        count_distinct("valor").alias("n_values"),
        seconds_between(ts, first_seen).alias("delay_seconds"),
        (first_seen > ts + hours_interval(live_hours)).alias("too_late"),
    )


def find_stuck_runs(wide_df: DataFrame, min_hours: int = MIN_STUCK_HOURS) -> DataFrame:
    """Find runs of consecutive hours with the same non-negative value in a series, a sign of a stuck sensor.

    These readings pass validation and are predictable from their lag features, so they trigger no alerts.
    """
    cumulative_window = (
        Window.partitionBy(*SERIES_KEY, "valor")
        .orderBy("end_ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _find_candidate_run_segments(wide_df, min_hours)
        # Gaps and islands: the end time minus the value's cumulative hour count is constant within a run.
        .withColumn(
            "run",
            col("end_ts") - hours_interval(F.sum("n_hours").over(cumulative_window)),
        )
        .groupBy(*SERIES_KEY, "valor", "run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_hours").alias("n_hours"),
        )
        .filter(col("n_hours") >= min_hours)
        .drop("run")
    )


def _find_candidate_run_segments(wide_df: DataFrame, min_hours: int) -> DataFrame:
    """Find constant-value segments in each wide row that reach ``min_hours`` or may continue in another row.

    A short segment bounded by other values cannot be part of a longer run. Dropping these removes almost
    all hours before the sort.
    """
    previous_end = col("before")
    segment_end = col("last")

    def get_value_at(hour: Column) -> Column:
        return get("first_values", hour - 1)

    end_hours = F.filter(
        lit(list(HOURS)),
        lambda hour: ~get_value_at(hour).eqNullSafe(get_value_at(hour + 1)),
    )
    adjacent_to_gap = (
        get_value_at(previous_end).isNull() | get_value_at(segment_end + 1).isNull()
    )
    may_continue = (
        (previous_end == 0)
        | (segment_end == len(HOURS))
        | (adjacent_to_gap & col("first_valid").isNotNull())
    )
    return (
        with_first_values(wide_df)
        .withColumn("ends", end_hours)
        # A non-outer explode would add a filter that re-parses the day's values for every hour.
        .select("*", posexplode_outer("ends").alias("piece", "last"))
        .withColumns(
            {
                "before": zeroifnull(get("ends", col("piece") - 1)),
                "valor": get_value_at(segment_end),
            }
        )
        .filter(
            (col("valor") >= 0)
            & (may_continue | (segment_end - previous_end >= min_hours))
        )
        .select(
            *SERIES_KEY,
            "valor",
            (col("day_start") + hours_interval(previous_end + 1)).alias("start_ts"),
            (col("day_start") + hours_interval(segment_end)).alias("end_ts"),
            (segment_end - previous_end).alias("n_hours"),
        )
    )


def compute_weather_coverage(dataset: DataFrame) -> DataFrame:
    """Count the hours with complete, partial or no weather data per station and month."""
    is_complete = all_not_null(WEATHER_COLUMNS)
    all_missing = coalesce(*WEATHER_COLUMNS).isNull()
    conditions = {
        "n_hours": lit(True),
        "n_complete": is_complete,
        "n_partial": ~is_complete & ~all_missing,
        "n_none": all_missing,
    }
    return (
        with_date(dataset)
        .groupBy("estacion", "ts_date", "estacion_meteo")
        .agg(
            *[
                _count_distinct_hours(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy(
            "estacion",
            year("ts_date").alias("year"),
            month("ts_date").alias("month"),
            "estacion_meteo",
        )
        .agg(*[F.sum(name).alias(name) for name in conditions])
        .withColumn("coverage", col("n_complete") / col("n_hours"))
    )


def find_unlocated_sources(
    feed: DataFrame, feed_key: str, sites: DataFrame, site_key: str
) -> DataFrame:
    """Find feed sites that are missing from the catalogue (``unlisted``) or lack coordinates (``no_position``)."""
    reporting_sites = (
        feed.filter(col(feed_key).isNotNull())
        .groupBy(col(feed_key).alias("site_id"))
        .agg(
            count("*").alias("n_rows"),
            F.min("snapshot_ts").alias("first_snapshot"),
            F.max("snapshot_ts").alias("last_snapshot"),
        )
    )
    listed_sites = sites.select(
        col(site_key).alias("site_id"), col("st_x").isNotNull().alias("placed")
    )
    reason = when(col("placed").isNull(), "unlisted").when(
        ~col("placed"), "no_position"
    )
    return (
        reporting_sites.join(listed_sites, "site_id", "left")
        .select(
            "site_id",
            reason.alias("reason"),
            "n_rows",
            "first_snapshot",
            "last_snapshot",
        )
        .filter(col("reason").isNotNull())
    )


def count_rows_by_stage(history: HistoryPipeline, code: int = TARGET_CODE) -> DataFrame:
    """Count the rows at each pipeline stage, from the raw archives to the features for the target code."""
    is_complete = col("complete")
    feature_counts = with_features(get_valid_readings(history.first_readings())).agg(
        count("*").alias("usable"),
        count_if(is_complete).alias("features"),
        count_if(is_complete & (col("magnitud") == code)).alias("target"),
    )
    stage_no = array_position(lit(STAGES), col("stage")).cast("int")
    stage_counts = history.row_counts().union(unpivot_stage_counts(feature_counts))
    return stage_counts.select(stage_no.alias("stage_no"), "stage", "n_rows")


def _count_distinct_hours(condition: Column | None = None) -> Column:
    """Count the distinct hours in a single-day group, optionally only for rows matching ``condition``.

    Hours are encoded as a bitmask to reduce shuffle size.
    """
    hour_bit = expr("shiftleft(1, hour(ts))")
    return bit_count(
        bit_or(
            hour_bit if condition is None else when(condition, hour_bit).otherwise(0)
        )
    )
