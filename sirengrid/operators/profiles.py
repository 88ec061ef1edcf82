"""Column profiling and distribution comparison for arbitrary tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    length,
    lit,
    nullif,
    posexplode,
    try_divide,
    when,
)

from sirengrid.functions.parsing import quoted
from sirengrid.functions.statistics import weighted_mean
from sirengrid.operators.ordering import with_running_totals
from sirengrid.runtime import create_small_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for all columns in one scan, pre-aggregating values before the shuffle."""
    column_names = df.columns
    value = col("value")
    n = col("count")
    strings = array(
        *(coalesce(col(quoted(name)).cast("string"), lit("")) for name in column_names)
    )
    unpivoted = df.select(posexplode(strings).alias("position", "value"))
    stats = (
        unpivoted.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(when(value == "", n)).alias("n_missing"),
            count_if(value != "").alias("n_distinct"),
            nullif(F.max(length(value)), lit(0)).alias("longest"),
        )
    )
    column_metadata = create_small_dataframe(
        df.sparkSession,
        [
            (position, name, dtype == "string")
            for position, (name, dtype) in enumerate(df.dtypes)
        ],
        "position int, column_name string, is_text boolean",
    )
    count_cols = ["n_rows", "n_missing", "n_distinct"]
    max_length = when(col("is_text"), col("longest")).alias("max_length")
    profile = column_metadata.join(stats, "position", "left").fillna(0, count_cols)
    return profile.select("column_name", *count_cols, max_length)


def compare_distributions(
    old: DataFrame, new: DataFrame, feature_cols: list[str]
) -> DataFrame:
    """Compare the distributions of the given numeric columns in two tables, ignoring nulls."""

    def unpivot_features(df: DataFrame, is_old: bool) -> DataFrame:
        values = array(*(col(name).cast("double") for name in feature_cols))
        unpivoted = df.select(posexplode(values).alias("position", "value"))
        return unpivoted.dropna().withColumn("is_old", lit(is_old))

    counts = (
        unpivot_features(old, True)
        .unionByName(unpivot_features(new, False))
        .groupBy("position", "value")
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
    )
    cdf_diff = try_divide("running_old", "total_old") - try_divide(
        "running_new", "total_new"
    )
    stats = (
        with_running_totals(counts, ["old", "new"], ["value"], ["position"])
        .groupBy("position")
        .agg(
            F.sum("old").alias("n_old"),
            F.sum("new").alias("n_new"),
            weighted_mean(col("value"), col("old")).alias("old_mean"),
            weighted_mean(col("value"), col("new")).alias("new_mean"),
            F.max(F.abs(cdf_diff)).alias("max_gap"),
        )
    )
    features = create_small_dataframe(
        old.sparkSession, enumerate(feature_cols), "position int, feature string"
    )
    return (
        features.join(stats, "position", "left")
        .drop("position")
        .fillna(0, ["n_old", "n_new"])
    )
