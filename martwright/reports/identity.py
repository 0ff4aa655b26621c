"""Identity resolution for client accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join, with_group_minimum


def identity_groups(clients: DataFrame) -> DataFrame:
    """Label each client with the minimum id and size of its group, linked transitively by shared name or website.

    These are the two columns on which the marts merge clients. Each client is linked only to the minimum id sharing
    its value, so the edge count stays linear rather than quadratic even when millions of clients share one value.
    """
    match_keys = clients.selectExpr(
        "id", "stack(2, 'name', name, 'website', website) AS (field, value)"
    )
    edges = with_group_minimum(
        match_keys.where("value <> ''"), ["field", "value"], "id", "other"
    )
    components = connected_components(edges.selectExpr("id AS node", "other"))
    group_sizes = components.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    client_groups = clients.join(components, F.expr("id = node"), "left").selectExpr(
        "id", "coalesce(root, id) AS group_id"
    )
    return lookup_join(
        client_groups, group_sizes, ["group_id"], spread_by=["id"], how="left"
    ).fillna({"group_size": 1})
