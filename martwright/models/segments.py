"""K-means segmentation of campaigns by click-through rate, cost per click and daily spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.session import materialize
from martwright.tables import Table

FEATURES = ("ctr", "cpc", "daily_spend")

MODEL_CAMPAIGN_SEGMENTS = Table(
    "model_campaign_segments",
    {"segment": "int", "campaigns": "bigint", **dict.fromkeys(FEATURES, "double")},
    key=("segment",),
)


def assign_segments(facts: DataFrame, segment_count: int = 6) -> DataFrame:
    """Return the three features and the zero-based `segment` of each campaign with paid clicks.

    The features span orders of magnitude, so they are log-transformed and standardised before clustering.
    """
    per_campaign = facts.where("impressions > 0 AND clicks > 0 AND cost > 0").groupBy(
        "campaign_id"
    )
    profiles = materialize(
        per_campaign.agg(
            F.expr("sum(clicks) / sum(impressions) AS ctr"),
            F.expr("double(sum(cost)) / sum(clicks) AS cpc"),
            F.expr("double(sum(cost)) / count(1) AS daily_spend"),
        )
    )
    stat_exprs = (
        f"struct(avg(ln({name})), stddev_pop(ln({name})), min({name}) < max({name}))"
        for name in FEATURES
    )
    [(campaign_count, *feature_stats)] = profiles.selectExpr(
        "count(1)", *stat_exprs
    ).collect()
    if not campaign_count:
        return profiles.withColumn("segment", F.lit(0))

    def scale_feature(
        name: str, mean: float, stddev: float, has_variance: bool
    ) -> Column:
        return (F.log(name) - mean) / stddev if has_variance and stddev else F.lit(0.0)

    scaled = F.array(
        *(
            scale_feature(name, *stats)
            for name, stats in zip(FEATURES, feature_stats, strict=True)
        )
    )
    features = profiles.withColumn("features", array_to_vector(scaled))
    model = KMeans(
        k=segment_count, seed=1, maxIter=100, tol=0.02, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return each segment's size and centroid. In the original feature units, the centroid is the geometric mean."""
    centroid = (F.exp(F.avg(F.log(name))).alias(name) for name in FEATURES)
    return assignments.groupBy("segment").agg(
        F.count("*").alias("campaigns"), *centroid
    )
