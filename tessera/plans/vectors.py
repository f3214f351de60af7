"""Vector features over the ``embeddings`` table, computed with array higher-order functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def embedding_norms(spark, root):
    """Per vector: Euclidean norm, coordinate sum, distance to the all-ones point and its largest coordinate."""
    v = F.col("embedding")
    sq = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    to_ones = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + (x.cast("double") - 1.0) * (x.cast("double") - 1.0))
    return read_table(spark, root, "embeddings").select(
        "vec_id",
        F.sqrt(sq).alias("norm"),
        F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double")).alias("coordinate_sum"),
        F.sqrt(to_ones).alias("distance_to_ones"),
        F.array_max(v).cast("double").alias("largest"),
    )


EMBEDDING_NORMS_SQL = """
SELECT vec_id, sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm,
       CAST(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE))) AS DOUBLE) AS coordinate_sum,
       sqrt(list_sum(list_transform(embedding, lambda x: (CAST(x AS DOUBLE) - 1.0) * (CAST(x AS DOUBLE) - 1.0)))) AS distance_to_ones,
       CAST(list_max(embedding) AS DOUBLE) AS largest
FROM embeddings
"""
