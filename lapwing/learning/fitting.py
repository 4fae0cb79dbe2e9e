"""Fit linear models on Spark deterministically, regardless of row order."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, expr, lit

from lapwing.functions.columns import alias_columns
from lapwing.sources.scratch import materialize

# The last digits of floating-point sums depend on row order. Round coefficients well above that noise.
_DECIMALS = 7
_RIDGE_PENALTY = 1e-4
_MAX_ITERATIONS = 25
_UNSEEN_CLASS_SCORE = -100.0


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns."""
    return expr(
        " + ".join(f"double({name}) * {weight!r}D" for name, weight in weights.items())
    )


def moment_sums(columns: Sequence[str]) -> list[Column]:
    """Return a sum-of-products aggregate for each pair of columns, including self-pairs."""
    pairs = combinations_with_replacement(columns, 2)
    return [
        expr(f"sum({col_a} * {col_b}) AS {_moment_column_name(col_a, col_b)}")
        for col_a, col_b in pairs
    ]


def sum_of_products(
    left_weights: Mapping[str, float], right_weights: Mapping[str, float]
) -> Column:
    """Compute the dot product of two `weighted_sum` columns from a row of `moment_sums`."""
    weights = Counter()
    for col_a, col_b in product(left_weights, right_weights):
        weights[_moment_column_name(col_a, col_b)] += (
            left_weights[col_a] * right_weights[col_b]
        )
    return weighted_sum(weights)


def solve_least_squares(
    partial_sums: DataFrame, features: Sequence[str], label: str
) -> dict[str, float]:
    """Solve for the least-squares coefficients of `label` on `features` from `moment_sums` rows.

    The pseudoinverse gives the minimum-norm solution for constant or collinear features.
    """
    columns = [*features, label]
    pairs = combinations_with_replacement(columns, 2)
    totals = partial_sums.selectExpr(
        *("sum({0}) AS {0}".format(_moment_column_name(*pair)) for pair in pairs)
    ).first()
    moments = np.array(
        [
            [totals[_moment_column_name(col_a, col_b)] or 0.0 for col_b in columns]
            for col_a in columns
        ]
    )
    weights = (
        np.linalg.pinv(moments[:-1, :-1], rtol=1e-9, hermitian=True) @ moments[:-1, -1]
    )
    return dict(zip(features, weights.round(_DECIMALS).tolist()))


def fit_class_scores(
    training_data: DataFrame, features: Sequence[str], label: str, classes: Sequence
) -> list[Column]:
    """Fit a logistic regression, and return each class's score as an expression of `features`.

    Duplicate rows are collapsed into one weighted example. Classes missing from the training data
    score lowest.
    """
    examples = materialize(training_data.groupBy(label, *features).count())
    distinct_labels = {row[0] for row in examples.select(label).distinct().collect()}
    seen_classes = [name for name in classes if name in distinct_labels]
    scores = {
        name: lit(0.0 if name in seen_classes else _UNSEEN_CLASS_SCORE)
        for name in classes
    }
    if len(seen_classes) > 1:
        label_index = array_position(lit(seen_classes), col(label)) - 1
        feature_array = array(*(col(name).cast("double") for name in features))
        vectors = examples.select(
            "count",
            *alias_columns(label=label_index, features=array_to_vector(feature_array)),
        )
        model = LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=_RIDGE_PENALTY,
            maxIter=_MAX_ITERATIONS,
        ).fit(vectors)
        weights = model.coefficientMatrix.toArray().round(_DECIMALS).tolist()
        intercepts = model.interceptVector.toArray().round(_DECIMALS).tolist()
        for name, row, intercept in zip(seen_classes, weights, intercepts):
            scores[name] = weighted_sum(dict(zip(features, row))) + intercept
    return list(scores.values())


def _moment_column_name(*columns: str) -> str:
    return "_by_".join(sorted(columns))
