"""Predict whether an order line is a return from customer, product and order features.

A logistic regression covers the low-cardinality factors. Customer IDs have too many distinct values
for that, so each customer gets a log-odds offset, stored in a table alongside the regression.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from marginscope.columns import CUSTOMER_ID
from marginscope.models.factors import build_factor_pipeline
from marginscope.operators.joins import join_lookup
from marginscope.sources.files import read_parquet, write_parquet
from marginscope.sources.filesystem import join_path
from marginscope.sources.scratch import materialize

# Amounts, quantities and return reasons are excluded to avoid target leakage.
RISK_FACTORS = (
    "customer_price_class",
    "customer_type",
    "product_category",
    "commodity_code",
    "order_channel",
    "is_price_override",
)

# Prior precision (inverse variance) of a factor's effect on the log-odds. It shrinks a customer
# with three lines and one return towards the average, and matters less as the sample grows.
_SHRINKAGE = 8.0


def filter_labelled_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that have an invoice date and are labelled as a sale or a return."""
    return lines.where("invoice_date IS NOT NULL AND is_return IN (0, 1)")


def train_return_model(lines: DataFrame, path: str) -> None:
    """Fit a logistic regression to :func:`filter_labelled_lines` output and save it to ``path``.

    Lines with the same factors and label are aggregated into one weighted example before fitting.
    """
    by_customer = materialize(
        lines.groupBy(CUSTOMER_ID, *RISK_FACTORS, "is_return").count()
    )
    by_factors = by_customer.groupBy(*RISK_FACTORS, "is_return")
    training_data = materialize(by_factors.agg(F.sum("count").alias("count")))
    line_count = training_data.agg(F.sum("count")).first()[0]
    if not line_count:
        raise ValueError("There are no lines to learn from")
    regression = LogisticRegression(
        labelCol="is_return",
        weightCol="count",
        regParam=_SHRINKAGE / line_count,
        standardization=False,
        maxIter=30,
    )
    model = build_factor_pipeline(regression, RISK_FACTORS).fit(training_data)
    model.write().overwrite().save(join_path(path, "factors"))
    # Take one Newton step from a zero effect towards the customer's observed return rate.
    gradient = "sum(count * (is_return - _usual))"
    hessian = "sum(count * _usual * (1 - _usual))"
    effect = expr(f"{gradient} / ({hessian} + {_SHRINKAGE}D) AS effect")
    effects = _with_baseline_risk(by_customer, path).groupBy(CUSTOMER_ID).agg(effect)
    write_parquet(effects, join_path(path, "customers"))


def customer_effects(spark: SparkSession, path: str) -> DataFrame:
    """Load each known customer's ``effect`` on the return log-odds from the model at ``path``."""
    return read_parquet(spark, "customers", path)


def add_return_probability(lines: DataFrame, path: str) -> DataFrame:
    """Add ``return_probability`` from the model at ``path``."""
    effects = customer_effects(lines.sparkSession, path).toDF(CUSTOMER_ID, "_effect")
    scored = _with_baseline_risk(join_lookup(lines, effects, [CUSTOMER_ID]), path)
    scaled_risk = expr("_usual * exp(least(nvl(_effect, 0), 30))")
    probability = scaled_risk / (scaled_risk + 1 - col("_usual"))
    return scored.select(*lines.columns, probability.alias("return_probability"))


def area_under_roc(scored: DataFrame) -> float:
    """Compute ROC AUC, the probability that a return scores higher than a sale."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="return_probability", labelCol="is_return"
    )
    return evaluator.evaluate(scored)


def _with_baseline_risk(lines: DataFrame, path: str) -> DataFrame:
    model = PipelineModel.load(join_path(path, "factors"))
    return model.transform(lines).withColumn(
        "_usual", vector_to_array("probability")[1]
    )
