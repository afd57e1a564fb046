"""Return probability model for shipped order lines."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.times import timestamp_ntz_literal
from tillwork.operators.lookup import lookup
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load

# Pseudo-count that smooths category return rates toward the mean, to stabilize small categories.
PRIOR_LINES = 40
# Training rows use out-of-fold category rates to prevent target leakage.
NUM_FOLDS = 10
# L2 regularization keeps the coefficients finite when a small training set is separable.
PRIOR_PRECISION = 1.0
# Round fitted values to this many decimals; further digits depend on task completion order.
FITTED_DIGITS = 6


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Train a return model on shipped lines placed before `cutoff` and score the rest.

    Every shipped line from `cutoff` on gets a `return_probability`, even with missing values or
    an unknown product. Its label is passed through for evaluation and never affects a score.
    """
    shipped = load(spark, data_dir, "order_lines").filter(
        F.col("shipped_ts").isNotNull()
    )
    shipped = lookup(shipped, load(spark, data_dir, "products"), "product_id")
    is_before_cutoff = F.col("placed_ts") < timestamp_ntz_literal(cutoff)
    scored = score_returns(
        shipped.filter(is_before_cutoff), shipped.filter(~is_before_cutoff)
    )
    return scored.select("line_id", "return_probability", "was_returned")


def score_returns(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on `train_df` and add `return_probability` to `scoring_df`.

    Both inputs are order lines joined with products. Labels in `scoring_df` are never read.
    Unless `train_df` has both classes, every row gets the smoothed base rate (0.5 if it is empty).
    """
    numeric_features = _numeric_features()
    labelled = train_df.filter(F.col("was_returned").isNotNull()).select(
        F.col("was_returned").cast("int").alias("label"),
        F.pmod(F.xxhash64("line_id"), F.lit(NUM_FOLDS)).alias("fold"),
        "category_id",
        *(expr.alias(name) for name, expr in numeric_features.items()),
    )
    labelled = materialize(labelled, "labelled-lines")
    line_count, return_count, *means = labelled.agg(
        F.count("*"),
        F.count_if(F.col("label") == 1),
        *(F.avg(name) for name in numeric_features),
    ).first()
    base_rate = (return_count + 1) / (line_count + 2)
    if return_count in (0, line_count):
        return scoring_df.withColumn("return_probability", F.lit(base_rate))

    # Every feature is centred, so filling nulls with zero imputes the mean.
    means = [round(mean or 0.0, FITTED_DIGITS) for mean in means]
    centred = [
        F.col(name) - mean for name, mean in zip(numeric_features, means, strict=True)
    ]
    features = [
        F.coalesce(expr, F.lit(0.0)) for expr in (*centred, F.col("category_risk"))
    ]
    out_of_fold_risk, category_risk = _target_encode_categories(labelled, base_rate)
    encoded = lookup(labelled, out_of_fold_risk, "category_id", "fold")
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / line_count, standardization=False
    )
    model = estimator.fit(
        encoded.withColumn("features", array_to_vector(F.array(*features)))
    )

    terms = zip(
        model.coefficients.toArray().round(FITTED_DIGITS).tolist(),
        features,
        strict=True,
    )
    intercept = F.lit(round(model.intercept, FITTED_DIGITS))
    log_odds = sum((weight * feature for weight, feature in terms), intercept)
    return (
        lookup(scoring_df, category_risk, "category_id")
        .withColumns(numeric_features)
        .select(
            *scoring_df.columns,
            (1 / (1 + F.exp(-log_odds))).alias("return_probability"),
        )
    )


def _numeric_features() -> dict[str, Column]:
    """Return the numeric feature expressions, which are null for missing or invalid values."""
    hours_to_ship = (F.col("shipped_ts") - F.col("placed_ts")).cast("long") / 3600
    discount = F.col("discount_pct")
    return {
        "log_hours_to_ship": F.when(hours_to_ship >= 0, F.log1p(hours_to_ship)),
        "log_unit_cents": F.log(F.try_divide("amount_cents", "quantity")),
        "log_quantity": F.log("quantity"),
        "log_weight": F.log("parcel.weight_g"),
        "discount": F.when(discount.between(0, 100), discount),
        "fragile": F.col("parcel.fragile").cast("int"),
    }


def _target_encode_categories(
    labelled: DataFrame, base_rate: float
) -> tuple[DataFrame, DataFrame]:
    """Return each category's log odds ratio against `base_rate`, both out-of-fold and overall."""

    def log_odds_ratio(return_count: Column, line_count: Column) -> Column:
        odds = (return_count + PRIOR_LINES * base_rate) / (
            line_count - return_count + PRIOR_LINES * (1 - base_rate)
        )
        return (F.log(odds) - math.log(base_rate / (1 - base_rate))).alias(
            "category_risk"
        )

    fold_counts = labelled.groupBy("category_id", "fold").agg(
        F.sum("label").alias("returns"), F.count("*").alias("lines")
    )
    category_window = Window.partitionBy("category_id")
    out_of_fold_counts = (
        F.sum(name).over(category_window) - F.col(name) for name in ("returns", "lines")
    )
    return (
        fold_counts.select("category_id", "fold", log_odds_ratio(*out_of_fold_counts)),
        fold_counts.groupBy("category_id").agg(
            log_odds_ratio(F.sum("returns"), F.sum("lines"))
        ),
    )
