"""Call tables partitioned into shards that can be read or overwritten independently."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from sirengrid.runtime import map_concurrently, observe_metrics
from sirengrid.sources.files import Files
from sirengrid.sources.output import Output
from sirengrid.sources.tables import load_table, read_table, build_writer

SHARDS = range(4)
SHARD_SEED = 45


def with_shard(calls: DataFrame) -> DataFrame:
    """Assign each call to a shard using a seeded hash of `row_id`.

    Unlike random assignment, hashing is deterministic across reruns, partitioning changes and
    task retries.
    """
    shard = pmod(xxhash64(lit(SHARD_SEED), "row_id"), lit(len(SHARDS)))
    return calls.withColumn("shard", shard.cast("int"))


def resolve_shards(shard: int | None) -> list[int]:
    """Validate `shard` and return it as a list, or return all shards if it is None."""
    if shard is None:
        return list(SHARDS)
    if shard not in SHARDS:
        raise ValueError(f"there is no shard {shard}; the shards are {list(SHARDS)}")
    return [shard]


def filter_shard(calls: DataFrame, shard: int | None) -> DataFrame:
    """Filter to the given shard, or return all rows if `shard` is None."""
    return (
        calls
        if shard is None
        else calls.filter(col("shard").isin(resolve_shards(shard)))
    )


def shard_count_exprs(shard: int | None = None) -> dict[str, Column]:
    """Return a row count expression for each selected shard."""
    return {f"shard_{n}": count_if(col("shard") == n) for n in resolve_shards(shard)}


def store_shards(
    out: Output, name: str, calls: DataFrame, shard: int | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Overwrite one or all shards in a single pass; return the stored rows and per-shard counts."""
    calls, counts = observe_metrics(
        filter_shard(calls, shard), **shard_count_exprs(shard)
    )
    if shard is None:
        build_writer(calls, out.fmt).partitionBy("shard").save(out.path(name))
        for empty_shard in (n for n in SHARDS if not counts.get[f"shard_{n}"]):
            out.write(f"{name}/shard={empty_shard}", calls.drop("shard").limit(0))
    else:
        out.write(f"{name}/shard={shard}", calls.drop("shard"))
    stored = load_table(out.spark, out.path(name), calls.schema, out.fmt)
    return filter_shard(stored, shard), counts.get


def read_shards(
    spark: SparkSession, path: str, schema: StructType, shard: int | None = None
) -> DataFrame:
    """Read shards and union them by name, failing on a missing shard or mismatched columns.

    Opening a table triggers a Spark job, so shards with the same schema are opened together.
    """
    if shard is None and _shards_match_schema(spark, path, schema):
        partitioned_schema = StructType([*schema, StructField("shard", IntegerType())])
        df = read_table(spark, path, partitioned_schema, allow_extra=False)
        # A single scan would create larger tasks, each sorting all its rows when writing by shard.
        return reduce(DataFrame.union, (filter_shard(df, n) for n in SHARDS))

    def read_shard(n: int) -> DataFrame:
        shard_df = read_table(spark, f"{path}/shard={n}", schema, allow_extra=False)
        return shard_df.withColumn("shard", lit(n))

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, read_shard, resolve_shards(shard)),
    )


def _shards_match_schema(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Return whether `path` contains exactly the expected shards, as CSV with matching headers."""
    files = Files(spark)
    header = ",".join(schema.names).encode() + b"\n"
    return files.count(f"{path}/[^._]*") == len(SHARDS) and all(
        files.first_bytes(f"{path}/shard={n}/part-*.csv", len(header)) == header
        for n in SHARDS
    )
