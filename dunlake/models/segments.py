"""Segment debtors by debt size, recovery rate and contact volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.concurrency import map_concurrently
from dunlake.functions.money import clamp, from_cents, safe_divide
from dunlake.reports.customers.totals import compute_customer_totals
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.scratch import checkpoint

FEATURES = ("log_deuda", "recovery", "log_gestiones")

# k-means converges to a local optimum, so it is run with several seeds.
RESTARTS = 4
_CELLS_PER_DEVIATION = 10


def assign_segments(df: DataFrame, features: Sequence[str], segments: int) -> DataFrame:
    """Add `segment`, the zero-based index of the nearest k-means centroid after scaling features to unit variance.

    Rows are first binned into a fine grid, and each cell is aggregated to its mean and row count. k-means
    runs on these weighted points, so every row contributes but the cost does not grow with the row count.
    Segments are ordered by the first feature of their centroid.
    """
    df = checkpoint(df)
    stddevs = df.agg(
        *[F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in features]
    ).first()
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(features, stddevs) if stddev
    ]
    if not scaled_features:
        return df.withColumn("segment", F.lit(0))

    grid_cells = checkpoint(
        df.groupBy(
            *[F.floor(value * _CELLS_PER_DEVIATION) for value in scaled_features]
        )
        .agg(
            F.array(*map(F.avg, scaled_features)).alias("mean"),
            F.count("*").alias("weight"),
        )
        .select(array_to_vector(F.col("mean")).alias("features"), "weight")
    )

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=segments, weightCol="weight", seed=seed, maxIter=40, tol=0.01
        ).fit(grid_cells)
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    _, centroids = min(map_concurrently(df.sparkSession, fit_kmeans, range(RESTARTS)))
    distances = F.array(
        *[_squared_distance(scaled_features, centroid) for centroid in centroids]
    )
    return df.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _squared_distance(point: Sequence[Column], centroid: Sequence[float]) -> Column:
    return sum((value - coordinate) ** 2 for value, coordinate in zip(point, centroid))


def debtor_profiles(totals: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each customer with debt in the output of `compute_customer_totals`."""
    return totals.filter(F.col("owed_cents") > 0).select(
        "customer_id",
        F.log1p(from_cents("owed_cents")).alias("log_deuda"),
        clamp(safe_divide("paid_cents", "owed_cents"), 0.0, 1.0).alias("recovery"),
        F.log1p("num_gestiones").alias("log_gestiones"),
    )


def customer_segments(spark: SparkSession, source: str, segments: int = 5) -> DataFrame:
    """Cluster debtors so that each segment can have its own collection strategy."""
    tables = open_portfolio(spark, source)
    totals = compute_customer_totals(
        tables.clientes, tables.deuda, tables.pagos, tables.gestiones
    )
    return assign_segments(debtor_profiles(totals), FEATURES, segments)
