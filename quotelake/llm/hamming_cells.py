"""Split the skewed buckets of a Hamming search into cells of bounded size.

A large cluster of near-duplicates has many distinct fingerprints that share most of their bits, so
it maps to few buckets. Pairwise comparison within them would be quadratic in the cluster size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    reduce,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quotelake.scaling.keyed import join_lookup
from quotelake.workspace import broadcast_if_small, materialize

BITS = 64

# A split is worth its replication cost if at most this fraction of the comparisons remains.
_SPLIT_SHARE_THRESHOLD = 0.5


def assign_bounded_cells(entries_df: DataFrame, distance: int, tile: int) -> DataFrame:
    """Replace the ``bucket`` of each (``probe``, ``value``) row with one or more ``cell`` IDs.

    A probe shares a cell with every value in its bucket that is within ``distance`` bits of it.
    Each cell holds at most roughly ``tile`` probes and ``tile`` values.

    The bits of a heavily skewed bucket are assigned round-robin to ``distance + 1`` partitions.
    Values within the distance match exactly on at least one partition, so each partition's bits
    form a sub-bucket key, and the sub-buckets are processed recursively. Buckets that would not
    benefit from a split are tiled instead.
    """
    grids_df = _plan_tile_grids(entries_df, tile)
    # Below this size, tiling replicates each entry fewer times than splitting does.
    skewed_df = grids_df.filter(least("rows", "columns") > distance + 1)
    if skewed_df.isEmpty():
        return _replicate_to_tiles(entries_df, grids_df)

    splits_df = _plan_bucket_splits(
        join_lookup(entries_df, skewed_df, ["bucket"], "left_semi"), distance + 1
    )
    entries_df = join_lookup(entries_df, splits_df, ["bucket"], "left")
    sub_bucket_key = xxhash64("bucket", "mask", col("value").bitwiseAND(col("mask")))
    sub_buckets_df = entries_df.withColumn("mask", explode("masks"))
    sub_buckets_df = materialize(
        sub_buckets_df.select(sub_bucket_key.alias("bucket"), "probe", "value")
    )
    unsplit_df = _replicate_to_tiles(entries_df.filter(isnull("masks")), grids_df)
    return unsplit_df.union(assign_bounded_cells(sub_buckets_df, distance, tile))


def _plan_tile_grids(entries_df: DataFrame, tile: int) -> DataFrame:
    """Compute the grid size (probe ``rows``, value ``columns``) of each bucket larger than one tile."""
    is_probe = col("probe")
    grids_df = entries_df.groupBy("bucket").agg(
        ceil(count_if(is_probe) / tile).alias("rows"),
        ceil(count_if(~is_probe) / tile).alias("columns"),
    )
    return broadcast_if_small(grids_df.filter(greatest("rows", "columns") > 1))


def _replicate_to_tiles(entries_df: DataFrame, grids_df: DataFrame) -> DataFrame:
    """Replicate each probe across one row of its bucket's grid, and each value down one column."""
    is_probe = col("probe")
    num_rows, num_columns = (greatest(name, lit(1)) for name in ("rows", "columns"))
    salt = pmod(xxhash64("value"), when(is_probe, num_rows).otherwise(num_columns))
    replica_ids = sequence(lit(0), when(is_probe, num_columns).otherwise(num_rows) - 1)
    replica_id = col("across")
    tile_id = when(is_probe, salt * num_columns + replica_id).otherwise(
        replica_id * num_columns + salt
    )
    return (
        join_lookup(entries_df, grids_df, ["bucket"], "left")
        .withColumn("across", explode(replica_ids))
        .select(xxhash64("bucket", tile_id).alias("cell"), "probe", "value")
    )


def _plan_bucket_splits(entries_df: DataFrame, num_partitions: int) -> DataFrame:
    """For each bucket worth splitting, return ``masks`` that evenly distribute its most variable bits.

    A bit's ``agreement`` is the probability that two entries in the bucket match on that bit. Every
    partition of an accepted split has a non-constant bit, so recursive splitting terminates.
    """

    def build_bit_stats(frequency: Column, position: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("long"), position)
        return struct(
            (frequency**2 + (1 - frequency) ** 2).alias("agreement"), bit.alias("bit")
        )

    def build_partition(partition_id: Column) -> Column:
        partition_bits = F.filter(
            "bits", lambda _, rank: rank % num_partitions == partition_id
        )
        mask = reduce(
            partition_bits["bit"], lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(x)
        )
        agreement = reduce(
            partition_bits["agreement"], lit(1.0), lambda acc, x: acc * x
        )
        return struct(mask.alias("mask"), agreement.alias("agreement"))

    bit_frequencies = array(
        *(avg(getbit("value", lit(position))) for position in range(BITS))
    )
    remaining_fraction = reduce("parts.agreement", lit(0.0), lambda acc, x: acc + x)
    return broadcast_if_small(
        entries_df.groupBy("bucket")
        .agg(bit_frequencies.alias("shares"))
        .withColumn("bits", sort_array(transform("shares", build_bit_stats)))
        .withColumn(
            "parts", transform(lit(list(range(num_partitions))), build_partition)
        )
        .filter(remaining_fraction <= _SPLIT_SHARE_THRESHOLD)
        .select("bucket", col("parts.mask").alias("masks"))
    )
