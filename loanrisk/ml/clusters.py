"""Borrower segmentation by loan amount, interest rate and income."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.ml.features import FEATURES_COL, WEIGHT_COL, standardize
from loanrisk.ml.splits import SEED
from loanrisk.operators.scaling import repartition_deterministically

_CLUSTER_FEATURES = ("int_rate", "loan_amnt", "annual_inc")
_CELLS_PER_STDDEV = 10
_TOLERANCE = 2e-3


def cluster_borrowers(
    loans: DataFrame, n_clusters: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign a k-means ``cluster`` to every loan with a positive amount, rate and income.

    Amount and income are log-transformed so that a few outliers do not form their own cluster.
    Clusters are numbered from 1 by ascending mean interest rate.
    """
    valid_loans = loans.where("loan_amnt > 0 AND int_rate > 0 AND annual_inc > 0")
    log_cols = {name: F.log(name) for name in ("loan_amnt", "annual_inc")}
    points = standardize(valid_loans.withColumns(log_cols), _CLUSTER_FEATURES)
    centres = _refine_centres(points, _init_centres(points, n_clusters, seed))
    assigned = points.withColumn("centre", _nearest(centres))
    mean_rates = assigned.groupBy("centre").agg(F.avg("int_rate").alias("rate"))
    centres_by_rate = [
        row.centre for row in mean_rates.orderBy("rate", "centre").take(n_clusters)
    ]
    cluster = F.array_position(
        F.lit(centres_by_rate).cast("array<int>"), F.col("centre")
    )
    return assigned.select("id", "grade", cluster.cast("int").alias("cluster"))


def _refine_centres(points: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Run Lloyd's algorithm on all points until convergence, with one scan per iteration."""
    while True:
        means = points.groupBy(_nearest(centres)).agg(_centroid()).collect()
        new_centres = [
            dict(means).get(index, centre) for index, centre in enumerate(centres)
        ]
        if max(map(math.dist, centres, new_centres)) < _TOLERANCE:
            return new_centres
        centres = new_centres


def _init_centres(points: DataFrame, n_clusters: int, seed: int) -> list[list[float]]:
    """Initialize centres by weighted k-means on a fine grid, so refinement needs few full scans."""
    cells = repartition_deterministically(
        points.groupBy(
            F.array(
                *[
                    F.floor(F.col(name) * _CELLS_PER_STDDEV)
                    for name in _CLUSTER_FEATURES
                ]
            )
        )
        .agg(_centroid(), F.count("*"))
        .toDF("cell", "mean", WEIGHT_COL),
        "cell",
    )
    cell_means = [row["mean"] for row in cells.take(n_clusters + 1)]
    if len(cell_means) <= n_clusters:
        return cell_means or [[0.0] * len(_CLUSTER_FEATURES)]
    kmeans = KMeans(
        k=n_clusters, weightCol=WEIGHT_COL, seed=seed, maxIter=100, tol=_TOLERANCE
    )
    model = kmeans.fit(cells.withColumn(FEATURES_COL, array_to_vector(F.col("mean"))))
    return [centre.tolist() for centre in model.clusterCenters()]


def _centroid() -> Column:
    # Round so that the floating-point summation order across tasks does not affect the result.
    return F.array(*[F.round(F.avg(name), 6) for name in _CLUSTER_FEATURES])


def _nearest(centres: list[list[float]]) -> Column:
    candidates = [
        F.struct(
            sum(
                (F.col(name) - value) ** 2
                for name, value in zip(_CLUSTER_FEATURES, centre)
            ).alias("distance"),
            F.lit(index).alias("index"),
        )
        for index, centre in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))["index"]
