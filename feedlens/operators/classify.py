"""Predict a missing category from a post's text.

A multinomial naive Bayes model (Spark MLlib) learns from posts whose
category is known.  Features are hashed word counts of the title,
description and tags; tags are also counted as whole tags, which are the
strongest signal.  Training is one distributed aggregation per class and
prediction is a per-row dot product, so both scale with the cluster; the
model itself is bounded by ``features`` x classes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import split_tags

# 65,536 hashed features: held-out accuracy is no better at 2^18, and the model
# (features x categories) stays a few megabytes.
FEATURES = 1 << 16


def _text(df: DataFrame) -> Column:
    tags = F.transform(F.coalesce(split_tags(F.col("tag_list")), F.array().cast("array<string>")),
                       lambda t: F.concat(F.lit(" tag_"), F.regexp_replace(F.lower(t), r"\s+", "_")))
    return F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")),
                       F.coalesce(F.col("description"), F.lit("")),
                       F.coalesce(F.col("tag_list"), F.lit("")),
                       F.array_join(tags, " "))


def fit_category_model(labelled: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Train on rows with a non-NULL ``category``."""
    train = labelled.where(F.col("category").isNotNull()).select(
        _text(labelled).alias("_text"), "category")
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}_]+",
                       toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURES),
        StringIndexer(inputCol="category", outputCol="_label", handleInvalid="skip"),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                   smoothing=smoothing, modelType="multinomial"),
    ])
    return pipeline.fit(train)


def predict_category(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``predicted_category``, one of the trained labels."""
    labels = model.stages[2].labels
    features = rows.select(*keep, _text(rows).alias("_text"))
    scored = model.stages[3].transform(model.stages[1].transform(model.stages[0].transform(features)))
    label_of = F.element_at(F.array(*[F.lit(l) for l in labels]),
                            F.col("_prediction").cast("int") + 1)
    return scored.select(*keep, label_of.alias("predicted_category"))


def impute_missing_category(pins: DataFrame) -> DataFrame:
    """``ind, unique_id, predicted_category`` for every cleaned pin row whose
    category is NULL, learned from the rows whose category is known."""
    model = fit_category_model(pins)
    missing = pins.where(F.col("category").isNull())
    return predict_category(model, missing, ["ind", "unique_id"])


def holdout_accuracy(pins: DataFrame, holdout: Column) -> DataFrame:
    """Train without the ``holdout`` rows, then score the held-out labelled
    rows that have a title or tags: ``held_out, correct, accuracy``."""
    labelled = pins.where(F.col("category").isNotNull())
    model = fit_category_model(labelled.where(~F.coalesce(holdout, F.lit(False))))
    test = labelled.where(holdout & (F.col("title").isNotNull() | F.col("tag_list").isNotNull()))
    scored = predict_category(model, test, ["category"])
    return scored.agg(F.count(F.lit(1)).alias("held_out"),
                      F.count_if(F.col("category") == F.col("predicted_category")).alias("correct")) \
                 .withColumn("accuracy", F.col("correct") / F.col("held_out"))
