"""Model-based imputation of missing values, as an improvement on filling with a constant.

Each model trains on labelled rows exported before `trained_until` and scores all other rows. The
actual value, if present, is returned alongside the prediction, so every run also measures accuracy
on held-out data. Predictions are null if the training set is empty.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    nullif,
    regexp_extract_all,
    when,
)

from martwright.columns import EXPORT_DATE
from martwright.functions.numbers import finite_or_null
from martwright.functions.text import clean_text, lowercase
from martwright.marketplace import NOT_AVAILABLE, PRODUCTS
from martwright.operators.dedup import select_first_per_id
from martwright.operators.joins import find_hot_keys, join_on_keys
from martwright.runtime import materialize

_DIMENSIONS = ["length", "height", "width"]
_WORD_BUCKETS = 1 << 16


def estimate_weights(products: DataFrame, trained_until: date) -> DataFrame:
    """Predict each product's weight from how its dimensions deviate from the category means.

    Weight is roughly volume times a category-specific density, which is linear in log space. Category
    means are joined from a lookup table, so the regression has four coefficients regardless of the
    number of categories. Missing features are imputed with the mean.
    """
    feature_cols = [*_DIMENSIONS, "photos"]
    features = _build_product_features(products)
    is_training = _is_training(col("weight"), trained_until)
    training_df = features.filter(is_training)
    known_weight = when(col("weight").isNotNull(), col("product_weight_g")).alias(
        "known_weight_g"
    )

    mean_exprs = [
        avg(name).alias(f"usual_{name}") for name in [*feature_cols, "weight"]
    ]
    global_stats = training_df.agg(
        *mean_exprs,
        F.min("weight").alias("lightest"),
        F.max("weight").alias("heaviest"),
    ).first()
    if global_stats.usual_weight is None:
        return features.select(
            "product_id",
            known_weight,
            lit(None).cast("double").alias("predicted_weight_g"),
        )

    def category_or_global_mean(name: str) -> Column:
        return coalesce(f"usual_{name}", lit(global_stats[f"usual_{name}"]))

    category_means = materialize(training_df.groupBy("category").agg(*mean_exprs))
    centred = join_on_keys(
        features, category_means, ["category"], hot=find_hot_keys(features, "category")
    )
    centred = centred.withColumns(
        {
            f"excess_{name}": coalesce(
                col(name) - category_or_global_mean(name), lit(0.0)
            )
            for name in [*feature_cols, "weight"]
        }
    )
    stages = [
        VectorAssembler(
            inputCols=[f"excess_{name}" for name in feature_cols], outputCol="features"
        ),
        LinearRegression(labelCol="excess_weight", solver="normal", regParam=1e-4),
    ]
    predictions = (
        Pipeline(stages=stages)
        .fit(centred.filter(is_training))
        .transform(centred.filter(~is_training))
    )
    log_weight = category_or_global_mean("weight") + col("prediction")
    clipped_log_weight = greatest(
        least(log_weight, lit(global_stats.heaviest)), lit(global_stats.lightest)
    )
    return predictions.select(
        "product_id", known_weight, exp(clipped_log_weight).alias("predicted_weight_g")
    )


def suggest_categories(products: DataFrame, trained_until: date) -> DataFrame:
    """Predict each product's category with Gaussian naive Bayes on its dimensions, density and photo count.

    Density replaces weight, which is strongly correlated with the dimensions and would violate the
    model's independence assumption.
    """
    feature_cols = [*_DIMENSIONS, "density", "photos"]
    features = _build_product_features(products).withColumn(
        "density", col("weight") - sum(map(col, _DIMENSIONS))
    )
    is_training = _is_training(col("category"), trained_until)
    means = (
        features.filter(is_training)
        .agg(*[avg(name).alias(name) for name in feature_cols])
        .first()
    )
    imputed = features.fillna({name: means[name] or 0.0 for name in feature_cols})
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        imputed
    )
    predictions = _classify(
        vectors, "category", is_training, NaiveBayes(modelType="gaussian")
    )
    return predictions.select(
        "product_id",
        col("category").alias("known_category"),
        col("predicted").alias("predicted_category"),
    )


def estimate_scores(reviews: DataFrame, trained_until: date) -> DataFrame:
    """Predict each review's score with multinomial naive Bayes on the words of its full comment.

    Feature hashing keeps the model size fixed and requires no vocabulary or language-specific processing.
    """
    score = (
        when(col("review_score").between(1, 5), col("review_score"))
        .cast("int")
        .alias("known_score")
    )
    comment = lowercase(coalesce("review_comment", lit("")))
    words = array_distinct(
        regexp_extract_all(comment, lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)
    ).alias("words")
    deduplicated = select_first_per_id(
        reviews, "review_id", EXPORT_DATE, "review_score", "review_comment"
    )
    tokenized = materialize(deduplicated.select("review_id", EXPORT_DATE, score, words))
    vectors = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS
    ).transform(tokenized)
    is_training = _is_training(col("known_score"), trained_until)
    predictions = _classify(
        vectors, "known_score", is_training, NaiveBayes(modelType="multinomial")
    )
    return predictions.select(
        "review_id",
        "known_score",
        col("predicted").cast("int").alias("predicted_score"),
    )


def _build_product_features(products: DataFrame) -> DataFrame:
    """Return each product's first record with a cleaned `category` and log-scaled measures, each null if invalid."""
    measures = {
        "weight": col("product_weight_g"),
        "photos": col("product_photos_qty") + 1.0,
        **{dimension: col(f"product_{dimension}_cm") for dimension in _DIMENSIONS},
    }
    category = nullif(
        nullif(clean_text(col("product_category_name")), lit("")), lit(NOT_AVAILABLE)
    )
    attribute_cols = [name for name in PRODUCTS.schema.names if name != "product_id"]
    return materialize(
        select_first_per_id(
            products, "product_id", EXPORT_DATE, *attribute_cols
        ).select(
            "product_id",
            EXPORT_DATE,
            "product_weight_g",
            category.alias("category"),
            *[
                log(finite_or_null(measure)).alias(name)
                for name, measure in measures.items()
            ],
        )
    )


def _is_training(label: Column, trained_until: date) -> Column:
    return label.isNotNull() & (col(EXPORT_DATE) < trained_until)


def _classify(
    df: DataFrame, label_col: str, is_training: Column, classifier: NaiveBayes
) -> DataFrame:
    """Fit the classifier on the training rows and return the remaining rows with a `predicted` string label."""
    training_df = df.filter(is_training)
    scoring_df = df.filter(~is_training)
    if training_df.isEmpty():
        return scoring_df.withColumn("predicted", lit(None).cast("string"))
    label_indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(
        training_df
    )
    model = classifier.fit(label_indexer.transform(training_df))
    return IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    ).transform(model.transform(scoring_df))
