"""Logistic regression that returns the fitted model as a column expression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.sources.scratch import materialize_with_metrics


def fit_logistic_regression(
    examples_df: DataFrame, features: list[str], label_col: str
) -> Column:
    """Fit a model of the boolean ``label_col`` and return its predicted probability expression.

    ``features`` are SQL expressions that must never be null. The result can be applied to any
    DataFrame with the columns they reference. Unless both classes are present in the training
    data, it is a constant: the Laplace-smoothed positive rate.
    """
    feature_array = F.expr(
        f"array({', '.join(f'DOUBLE({feature})' for feature in features)})"
    )
    train_df, metrics = materialize_with_metrics(
        examples_df.select(
            feature_array.alias("features"), F.col(label_col).cast("int").alias("label")
        ),
        "examples",
        examples=F.count("*"),
        positives=F.expr("count_if(label = 1)"),
    )
    if metrics["positives"] in (0, metrics["examples"]):
        return F.lit((metrics["positives"] + 1) / (metrics["examples"] + 2))
    estimator = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.col("features")))
    )
    # Round to six decimals to mask floating-point noise from the gradient aggregation order.
    terms = [
        f"{weight:.6f}D * ({feature})"
        for weight, feature in zip(model.coefficients, features)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")
