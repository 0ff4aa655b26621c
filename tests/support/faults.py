"""Fault injection helpers for tests."""


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by removing its shuffle outputs and cached RDD blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
