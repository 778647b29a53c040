"""Clusters of symbols by how their volume spreads over the trading day.

This is k-means with one aggregation per step. MLlib's draws its start from the partitioning, so
its clusters change with the cluster's size; here they depend on the data alone.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count_if,
    from_json,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from quotelake.functions.times import HOUR, exchange_seconds
from quotelake.scaling.running import with_global_row_number
from quotelake.workspace import materialize

TRADING_HOURS = range(9, 16)
SHARE_COLUMNS = tuple(f"share_{hour}" for hour in TRADING_HOURS)

Centroids = dict[int, list[float]]


def build_trading_profiles(bars: DataFrame) -> DataFrame:
    """The share of each symbol's volume that falls in each hour of the exchange's day."""
    hours = bars.select(
        "symbol",
        (exchange_seconds(col("event_time")) / HOUR).cast("int").alias("hour"),
        col("volume").cast("double"),
    ).filter(col("hour").isin(*TRADING_HOURS) & (col("volume") > 0))

    def share(hour: int) -> Column:
        return F.sum(when(col("hour") == hour, col("volume")).otherwise(0)) / F.sum(
            "volume"
        )

    return hours.groupBy("symbol").agg(
        *(share(hour).alias(name) for hour, name in zip(TRADING_HOURS, SHARE_COLUMNS))
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 4, max_unsettled: float = 0.005
) -> DataFrame:
    """Add each profile's ``cluster`` and its ``distance`` from that cluster's mean.

    The search starts from equal groups by morning share and only ever improves on them. It ends
    when at most ``max_unsettled`` of the symbols are nearer to another cluster's mean.
    """
    points = materialize(
        with_global_row_number(profiles, [SHARE_COLUMNS[0], "symbol"], "position")
    )
    count = points.count()
    cluster = _assign_equal_groups(count, clusters)
    means, _ = _update_centroids(points, cluster, cluster)
    while count:
        centres = _reseed_empty_clusters(points, means, clusters)
        nearest = _nearest_centroid(centres)["cluster"]
        next_means, moved = _update_centroids(points, cluster, nearest)
        if len(centres) == len(means) and moved <= max_unsettled * count:
            break
        cluster, means = nearest, next_means

    own = F.filter(
        _centroid_distances(means), lambda option: option["cluster"] == col("cluster")
    )
    return points.withColumn("cluster", cluster).select(
        "symbol", *SHARE_COLUMNS, "cluster", sqrt(own[0]["squared"]).alias("distance")
    )


def _assign_equal_groups(count: int, groups: int) -> Column:
    """Cut the positions 1 to ``count`` into groups as equal as can be, larger ones first."""
    size, larger = divmod(count, groups)
    ends = (group * size + min(group, larger) for group in range(1, groups))
    return sum(((col("position") > end).cast("int") for end in ends), lit(0))


def _centroid_distances(centres: Centroids) -> Column:
    """The ``squared`` distance from a row's profile to each ``cluster``'s centre."""
    listed = json.dumps(
        [{"cluster": cluster, "at": at} for cluster, at in centres.items()]
    )

    def distance(centre: Column) -> Column:
        gaps = zip_with(
            centre["at"], array(*SHARE_COLUMNS), lambda a, b: (a - b) * (a - b)
        )
        squared = aggregate(gaps, lit(0.0), lambda total, gap: total + gap)
        return struct(squared.alias("squared"), centre["cluster"].alias("cluster"))

    literal = from_json(lit(listed), "array<struct<cluster: int, at: array<double>>>")
    return transform(literal, distance)


def _nearest_centroid(centres: Centroids) -> Column:
    return array_min(_centroid_distances(centres))


def _update_centroids(
    points: DataFrame, before: Column, after: Column
) -> tuple[Centroids, int]:
    """The cluster means of the assignment ``after``, and how many symbols it moves."""
    # Decimal sums are exact, so the order in which tasks finish cannot tip a close call.
    totals = [F.sum(col(name).cast("decimal(28, 24)")) for name in SHARE_COLUMNS]
    groups = (
        points.withColumns({"before": before, "after": after})
        .groupBy("after")
        .agg(F.count("*"), count_if(col("before") != col("after")), array(*totals))
        .collect()
    )
    means = {
        cluster: [float(total / size) for total in sums]
        for cluster, size, _, sums in groups
    }
    return means, sum(moved for _, _, moved, _ in groups)


def _reseed_empty_clusters(
    points: DataFrame, means: Centroids, clusters: int
) -> Centroids:
    """Restart each empty cluster at the profile farthest from all centres, if any stands apart."""
    centres = dict(means)
    for empty in sorted(set(range(clusters)) - set(means)):
        (farthest,) = points.agg(
            F.max(struct(_nearest_centroid(centres)["squared"], *SHARE_COLUMNS))
        ).first()
        squared, *profile = farthest
        if squared > 1e-30:
            centres[empty] = profile
    return centres
