"""K-means clustering of functions by their hourly invocation profiles."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.grid import hour_of_day
from emberline.operators.sampling import SEED
from emberline.operators.series import filter_identified_rows
from emberline.trace import HOURS_PER_DAY

# Maximum fraction of functions that may be closer to another cluster's mean than to their own.
REASSIGNMENT_TOLERANCE = 0.005

Centres = list[list[float]]


class Clustering(NamedTuple):
    members: DataFrame
    centres: Centres


def hourly_profiles(series_df: DataFrame) -> DataFrame:
    """Compute each function's `profile` (share of invocations by hour of day) and `peak_hour`."""
    hourly_sql = ", ".join(
        f"sum(IF(hour = {h}, invocations, 0))" for h in range(HOURS_PER_DAY)
    )
    return (
        filter_identified_rows(series_df)
        .withColumn("hour", hour_of_day(F.col("global_minute")))
        .groupBy("hashfunction")
        .agg(
            F.expr(f"array({hourly_sql})").alias("calls"),
            F.sum("invocations").alias("total"),
        )
        .select(
            "hashfunction",
            (F.array_position("calls", F.array_max("calls")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("calls", lambda calls: calls / F.col("total")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles_df: DataFrame, k: int = 4, seed: int = SEED
) -> Clustering:
    """Add each profile's 1-based k-means `cluster` and its squared `distance` to the centre.

    MLlib fits the initial centres. It can return empty clusters or centres that differ slightly
    from their cluster means, so extra Lloyd iterations run until both are resolved.
    """
    if profiles_df.isEmpty():
        return Clustering(
            profiles_df.withColumns({"cluster": F.lit(1), "distance": F.lit(0.0)}), []
        )
    vectors_df = profiles_df.select(array_to_vector(F.col("profile")).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=100).fit(vectors_df)
    prev_centres = None
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        means, reassignment_rate, outlier = _lloyd_step(
            profiles_df, centres, prev_centres
        )
        if len(means) < k and outlier:
            prev_centres, centres = None, [*means, outlier]
        elif len(means) < len(centres):
            prev_centres, centres = None, means
        elif prev_centres and reassignment_rate <= REASSIGNMENT_TOLERANCE:
            members_df = (
                profiles_df.withColumn("distances", _distances(prev_centres))
                .withColumn("cluster", _nearest_cluster("distances"))
                .withColumn(
                    "distance",
                    F.expr(_distance_sql(f"{_centres_sql(centres)}[cluster - 1]")),
                )
            )
            return Clustering(members_df.drop("distances"), centres)
        else:
            prev_centres, centres = centres, means


def _centres_sql(centres: Centres) -> str:
    points = (", ".join(f"{coord!r}D" for coord in centre) for centre in centres)
    return f"array({', '.join(f'array({point})' for point in points)})"


def _distance_sql(centre: str) -> str:
    return f"reduce(zip_with(profile, {centre}, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"


def _distances(centres: Centres) -> Column:
    return F.expr(
        f"transform({_centres_sql(centres)}, centre -> {_distance_sql('centre')})"
    )


def _nearest_cluster(distances_col: str) -> Column:
    return F.array_position(distances_col, F.array_min(distances_col)).cast("int")


def _lloyd_step(
    profiles_df: DataFrame, centres: Centres, prev_centres: Centres | None
) -> tuple[Centres, float, list[float] | None]:
    """Run one Lloyd iteration, assigning each profile to its nearest centre.

    Return the means of the non-empty clusters, the fraction of profiles reassigned relative to
    `prev_centres`, and the profile farthest from its centre among clusters with more than one
    distinct profile (None if there are no such clusters).
    """
    distance = F.array_min("distances")
    is_reassigned = distance < F.element_at("distances", _nearest_cluster("earlier"))
    mean_sql = ", ".join(f"avg(profile[{h}])" for h in range(HOURS_PER_DAY))
    clusters = sorted(
        profiles_df.withColumn("distances", _distances(centres))
        .withColumn(
            "earlier", _distances(prev_centres) if prev_centres else F.col("distances")
        )
        .groupBy(_nearest_cluster("distances").alias("cluster"))
        .agg(
            F.expr(f"array({mean_sql})").alias("mean"),
            F.count("*").alias("size"),
            F.count_if(is_reassigned).alias("strays"),
            F.max(F.struct(distance, "profile")).alias("remotest"),
            (F.min("profile") != F.max("profile")).alias("is_mixed"),
        )
        .collect()
    )
    farthest = max(
        (cluster.remotest for cluster in clusters if cluster.is_mixed), default=None
    )
    reassignment_rate = sum(c.strays for c in clusters) / sum(c.size for c in clusters)
    return (
        [cluster.mean for cluster in clusters],
        reassignment_rate,
        farthest and farthest.profile,
    )
