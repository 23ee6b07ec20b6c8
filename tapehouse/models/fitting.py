"""Shared helpers for linear models: per-feature ridge regularisation and scoring in plain SQL.

``features`` maps each column to the prior scale of its coefficient. Each column is multiplied by its scale and all
coefficients get the same fixed L2 penalty. A feature with a small prior scale is therefore shrunk towards zero until
the data outweighs the prior, and the same model specification applies at any training set size.
"""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prior scale for a coefficient that should be effectively unregularised.
WEAK_PRIOR_SCALE = 100.0


def ridge_reg_param(n_examples: int) -> float:
    """Convert the fixed L2 penalty to the per-example ``regParam`` that Spark ML estimators expect."""
    return 1 / n_examples


def build_training_set(
    examples: DataFrame, features: Mapping[str, float], label: str
) -> DataFrame:
    """Build the scaled ``features`` vector and ``label`` column that Spark ML estimators expect."""
    vector = array_to_vector(
        F.array(*(F.col(name) * prior_scale for name, prior_scale in features.items()))
    )
    return examples.select(
        vector.alias("features"), F.expr(f"double({label}) AS label")
    )


def linear_score(model, features: Mapping[str, float]) -> str:
    """Return a fitted model's linear predictor as a SQL expression, so scoring stays in whole-stage codegen."""
    terms = [
        f"{float(weight * features[name])!r}D * {name}"
        for weight, name in zip(model.coefficients, features)
    ]
    return " + ".join([f"{model.intercept!r}D", *terms])
