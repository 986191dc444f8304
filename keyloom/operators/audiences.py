"""Cluster titles into segments by audience similarity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.sources.scratch import ScratchDirectory, materialize

_SPARSE_VECTOR_TYPE = 0


def audience_segments(
    wide_df: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Replace ``cells`` with a zero-based ``segment``, dropping rows whose cells are all empty.

    A row's audience is the set of its non-empty cell indices, encoded as a sparse unit vector with
    one dimension per user. Segments are assigned by k-means.
    """
    audience = F.array_compact(
        F.transform("cells", lambda cell, user_index: F.when(cell != "", user_index))
    )
    audiences_df = wide_df.withColumn("audience", audience).drop("cells")
    audiences_df = materialize(audiences_df, "audiences").filter(F.size("audience") > 0)
    passthrough_columns = [name for name in wide_df.columns if name != "cells"]
    max_user_index = audiences_df.agg(F.max(F.array_max("audience"))).first()[0]
    if max_user_index is None:
        return audiences_df.select(*passthrough_columns, F.lit(0).alias("segment"))
    vector_struct = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        F.lit(max_user_index + 1).alias("size"),
        F.col("audience").alias("indices"),
        F.array_repeat(1 / F.sqrt(F.size("audience")), F.size("audience")).alias(
            "values"
        ),
    )
    # No built-in function creates a sparse vector, so round-trip its struct form through Parquet.
    with ScratchDirectory(wide_df.sparkSession, "vectors") as scratch:
        audiences_df.select(
            *passthrough_columns, vector_struct.alias("features")
        ).write.parquet(scratch.path("table"))
        schema = audiences_df.select(*passthrough_columns).schema.add(
            "features", VectorUDT()
        )
        features_df = wide_df.sparkSession.read.schema(schema).parquet(
            scratch.path("table")
        )
        # The block solver fails when there are fewer distinct audiences than segments.
        model = KMeans(
            k=num_segments, predictionCol="segment", seed=seed, solver="row"
        ).fit(features_df)
        return materialize(
            model.transform(features_df).select(*passthrough_columns, "segment"),
            "segments",
        )
