"""Segment products by demand pattern so that each segment can have its own stocking policy."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stockwarden.actions import run_concurrently
from stockwarden.models.demand import IS_WEEKEND
from stockwarden.models.regression import ConvergenceError
from stockwarden.operators.rows import aggregate_by
from stockwarden.sources.scratch import materialize

_WEEKEND_UNITS = f"sum(if({IS_WEEKEND}, units_sold, 0))"
_FEATURES = {
    "log_mean_units": "log1p(avg(units_sold))",
    "zero_share": "count_if(units_sold = 0) / count(*)",
    "weekend_share": f"coalesce(try_divide({_WEEKEND_UNITS}, sum(units_sold)), 0)",
    "stockout_share": "count_if(stockout_flag) / count(*)",
}

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def segment_products_by_demand(
    inventory: DataFrame, num_segments: int = 5, max_passes: int = 500
) -> DataFrame:
    """Cluster products on standardised demand features. Segment 0 has the lowest daily sales.

    Raises `ConvergenceError` if the best model does not converge within `max_passes` iterations.
    """
    products = materialize(
        aggregate_by(
            inventory.filter("units_sold IS NOT NULL"), ["product_id"], **_FEATURES
        )
    )
    if products.select(*_FEATURES).distinct().count() < 2:
        return products.withColumn("segment", lit(0))

    assembled_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="traits"
    ).transform(products)
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=max_passes, tol=0.005)
        for seed in SEEDS
    ]
    models = run_concurrently(
        scaled_df.sparkSession,
        [partial(estimator.fit, scaled_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_passes:
        raise ConvergenceError(f"The segments did not settle in {max_passes} passes.")

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return best_model.transform(scaled_df).select(*products.columns, segment)
