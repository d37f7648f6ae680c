"""Cluster funds into peer groups by their allocation to equities, bonds and cash."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, sqrt, var_pop, when

from fundtally.functions.money import sum_or_zero
from fundtally.operators.positions import filter_reported_positions
from fundtally.schemas import BONDS, CASH, EQUITIES
from fundtally.workspace import checkpoint

_SHARES = {"equity_share": EQUITIES, "bond_share": BONDS, "cash_share": CASH}


def compute_asset_mix(positions: DataFrame) -> DataFrame:
    """Compute each asset class's share of a fund's gross value across all its reports.

    Funds with zero gross value are excluded.
    """
    gross_values = [
        sum_or_zero(
            when(col("financial_type") == asset_class, F.abs("market_value"))
        ).alias(name)
        for name, asset_class in _SHARES.items()
    ]
    total = sum(col(name) for name in _SHARES)
    funds = (
        filter_reported_positions(positions)
        .groupBy("fund")
        .agg(*gross_values)
        .filter(total > 0)
    )
    return funds.select("fund", *[(col(name) / total).alias(name) for name in _SHARES])


def cluster_funds(
    positions: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Return each fund's asset mix and k-means ``cluster``, using the best of ``n_init`` runs."""
    asset_mix = checkpoint(compute_asset_mix(positions))
    weighted_df = checkpoint(
        asset_mix.groupBy(array(*_SHARES).alias("mix"))
        .agg(count("*").alias("funds"))
        .orderBy("mix")
        .select(array_to_vector("mix").alias("features"), "funds")
    )
    k = min(n_clusters, weighted_df.count())
    if k < 2:
        return asset_mix.withColumn("cluster", lit(0))
    # Scale the convergence tolerance to the data so it also works when the variance is tiny.
    stddev = asset_mix.agg(sqrt(sum(map(var_pop, _SHARES)))).first()[0]
    k_means = KMeans(
        k=k,
        initSteps=k,
        maxIter=50,
        tol=stddev / 1000,
        weightCol="funds",
        predictionCol="cluster",
    )
    models = [k_means.setSeed(seed).fit(weighted_df) for seed in range(n_init)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    features = asset_mix.withColumn("features", array_to_vector(array(*_SHARES)))
    return best_model.transform(features).drop("features")
