"""Groups of apps that share function ids, found as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators import joins
from emberline.operators.components import find_connected_components
from emberline.session import checkpoint


def linked_app_groups(invocations: DataFrame) -> DataFrame:
    """Return each app's group id (the smallest member id), group size and shared function count."""
    app_functions = checkpoint(
        invocations.select("hashapp", "hashfunction")
        .where("hashapp IS NOT NULL")
        .distinct()
    )
    # Link each function's apps to the one with the smallest id: one edge per app, not per pair.
    shared_functions = (
        app_functions.dropna()
        .groupBy("hashfunction")
        .agg(F.min("hashapp").alias("low"), F.count("*").alias("n_apps"))
        .where("n_apps > 1")
    )
    edges = checkpoint(
        joins.skew_join(app_functions, shared_functions, ["hashfunction"])
        .groupBy(F.col("hashapp").alias("high"), "low")
        .agg(F.count("*").alias("n_shared"))
    )
    components = find_connected_components(
        edges.select("high", "low").where("high > low")
    )
    apps = checkpoint(
        app_functions.selectExpr("hashapp AS high", "hashapp AS low", "0 AS n_shared")
        .unionByName(edges)
        .unionByName(components, allowMissingColumns=True)
        .groupBy(F.col("high").alias("hashapp"))
        .agg(
            F.min("low").alias("group_id"),
            F.sum("n_shared").alias("n_shared_functions"),
        )
    )
    group_sizes = apps.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return joins.skew_join(apps, group_sizes, ["group_id"]).select(
        "hashapp", "group_id", "group_size", "n_shared_functions"
    )
