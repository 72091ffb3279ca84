"""Delivery planning: late delivery prediction and clustering of zip prefixes into zones."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    hypot,
    inline,
    lit,
    log1p,
    min_by,
    struct,
    timestamp_diff,
    when,
)

from martwright.analytics.lookups import deduplicate_order_lines
from martwright.columns import EXPORT_DATE, ROW_NO
from martwright.functions.geo import is_valid_coordinate
from martwright.functions.text import normalize_for_comparison
from martwright.functions.times import is_time, parse_time
from martwright.operators.dedup import select_first_per_id
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.operators.ordering import lower_medians
from martwright.runtime import map_concurrently, materialize, new_scratch_path

_FEATURE_BUCKETS = 1 << 10
_ZIP_PREFIX_COLUMN = "geolocation_zip_code_prefix"


def late_delivery_risk(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    trained_until: date,
    max_promised_days: float = 60,
) -> DataFrame:
    """Predict each order's late delivery probability with logistic regression on purchase-time features.

    Trains on delivered orders exported before `trained_until` and scores all other orders. The risk
    is null unless the training set contains both late and on-time orders. A promised lead time above
    `max_promised_days` is treated as a mistyped date and encoded as an outlier flag, because its raw
    value would dominate the fit.
    """
    features = materialize(
        _build_order_features(orders, customers, items, sellers, max_promised_days)
    )
    is_training = col("was_late").isNotNull() & (col(EXPORT_DATE) < trained_until)
    if features.filter(is_training).select("was_late").distinct().count() < 2:
        null_risk = lit(None).cast("double").alias("late_risk")
        return features.filter(~is_training).select("order_id", "was_late", null_risk)

    feature_cols = [
        "promised_days",
        "odd_promise",
        "log_lines",
        "customer_state",
        "seller_state",
        "same_state",
    ]
    hashed = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_FEATURE_BUCKETS
    ).transform(features)
    training_df = hashed.filter(is_training).withColumn(
        "label", col("was_late").cast("double")
    )
    # Save and reload the model to drop its training summary, whose SparkSession can't always be serialized to executors.
    model_path = new_scratch_path(orders.sparkSession, "model")
    LogisticRegression(regParam=0.01, maxIter=30, tol=1e-3).fit(training_df).save(
        model_path
    )
    predictions = LogisticRegressionModel.load(model_path).transform(
        hashed.filter(~is_training)
    )
    return predictions.select(
        "order_id", "was_late", vector_to_array("probability")[1].alias("late_risk")
    )


def delivery_zones(
    geolocation: DataFrame, zones: int, num_restarts: int = 4
) -> DataFrame:
    """Locate each zip prefix and assign it to the nearest of up to `zones` k-means centroids.

    A prefix's location is its median latitude and longitude, which is robust to outliers. k-means can
    converge to a poor local optimum, so the lowest-cost model from `num_restarts` runs is used.
    """
    points = geolocation.dropna(subset=_ZIP_PREFIX_COLUMN).filter(
        is_valid_coordinate(col("geolocation_lat"), col("geolocation_lng"))
    )
    hot_keys = find_hot_keys(points, _ZIP_PREFIX_COLUMN)
    median_lat, median_lng = (
        lower_medians(
            points, [_ZIP_PREFIX_COLUMN], f"geolocation_{axis}", hot_keys
        ).select(_ZIP_PREFIX_COLUMN, col("median").alias(axis))
        for axis in ("lat", "lng")
    )
    zip_locations = materialize(median_lat.join(median_lng, _ZIP_PREFIX_COLUMN))

    centroids = (
        zip_locations.select("lat", "lng")
        .distinct()
        .orderBy("lat", "lng")
        .take(zones + 1)
    )
    if len(centroids) > zones:
        vectors = VectorAssembler(
            inputCols=["lat", "lng"], outputCol="features"
        ).transform(zip_locations)
        models = map_concurrently(
            lambda seed: KMeans(k=zones, seed=seed).fit(vectors), range(num_restarts)
        )
        best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            tuple(map(float, centroid)) for centroid in best_model.clusterCenters()
        )

    candidate_zones = [
        struct(
            hypot(col("lat") - zone_lat, col("lng") - zone_lng).alias("distance"),
            lit(zone_no).alias("zone_no"),
            lit(zone_lat).alias("zone_lat"),
            lit(zone_lng).alias("zone_lng"),
        )
        for zone_no, (zone_lat, zone_lng) in enumerate(centroids or [(0.0, 0.0)])
    ]
    return zip_locations.select(
        "*", inline(array(array_min(array(*candidate_zones))))
    ).drop("distance")


def _build_order_features(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    max_promised_days: float,
) -> DataFrame:
    hot_keys = {
        **find_hot_keys(items, "seller_id"),
        **find_hot_keys(orders, "customer_id"),
    }
    time_cols = ["purchased_at", "promised_at", "delivered_at"]
    purchased_at, promised_at, delivered_at = map(col, time_cols)
    deduplicated = select_first_per_id(
        orders, "order_id", "customer_id", EXPORT_DATE, *time_cols
    )
    lead_times = deduplicated.filter(
        is_time(purchased_at) & is_time(promised_at)
    ).select(
        "order_id",
        "customer_id",
        EXPORT_DATE,
        (parse_time(delivered_at) > parse_time(promised_at)).alias("was_late"),
        (
            timestamp_diff("MINUTE", parse_time(purchased_at), parse_time(promised_at))
            / (24 * 60)
        ).alias("days"),
    )

    def get_states(df: DataFrame, entity: str) -> DataFrame:
        state = normalize_for_comparison(col(f"{entity}_state")).alias(
            f"{entity}_state"
        )
        return select_first_per_id(df, f"{entity}_id", f"{entity}_state").select(
            f"{entity}_id", state
        )

    line_features = (
        deduplicate_order_lines(items, "seller_id")
        .groupBy("order_id")
        .agg(
            log1p(count("*")).alias("log_lines"),
            min_by("seller_id", ROW_NO).alias("seller_id"),
        )
    )
    line_features = join_on_keys(
        line_features, get_states(sellers, "seller"), ["seller_id"], hot=hot_keys
    )
    features = join_on_keys(
        lead_times, get_states(customers, "customer"), ["customer_id"], hot=hot_keys
    )
    is_valid_lead_time = col("days").between(0, max_promised_days)
    return join_on_keys(features, line_features, ["order_id"]).withColumns(
        {
            "promised_days": when(is_valid_lead_time, col("days")),
            "odd_promise": when(~is_valid_lead_time, col("days") < 0),
            "same_state": col("customer_state") == col("seller_state"),
        }
    )
