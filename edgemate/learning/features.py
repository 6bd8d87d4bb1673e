"""Degree statistics that the models build their features from."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.operators.graph import arcs, degrees
from edgemate.plans.checkpoints import store
from edgemate.plans.joins import join_endpoints

RIDGE_PENALTY = 1e-4


def vertex_statistics(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per vertex: its ``degree``, its ``leaves``, and two sums over its neighbours.

    ``demand`` adds up ``1 / degree`` of the neighbours: how many would pick this vertex if each
    picked at random. ``fill`` is the vertex's load in the fractional matching that gives every
    edge one over the larger degree of its ends.
    """
    return (
        join_endpoints(
            arcs(edges, by),
            store(degrees(edges, by)),
            "inner",
            by,
            ends=("id", "partner"),
        )
        .groupBy(*by, "id")
        .agg(
            expr("count(1) AS degree"),
            expr("count_if(partner_degree = 1) AS leaves"),
            expr(f"{_sum_of_inverses('partner_degree')} AS demand"),
            expr(f"{_sum_of_inverses('greatest(id_degree, partner_degree)')} AS fill"),
        )
    )


def fit_linear(training: DataFrame, features: Mapping[str, str], label: str) -> str:
    """Fit a ridge regression of one SQL expression on others, in a single pass over the rows.

    The model comes back as a SQL expression, so that scoring stays in generated code.
    """
    columns = [
        f"double({sql}) AS {name}" for name, sql in {**features, "label": label}.items()
    ]
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    rows = assembler.transform(training.selectExpr(*columns))
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(rows)
    weighted = zip(model.coefficients.toArray(), features.values(), strict=True)
    # Rounding hides the noise that the order of summation leaves in the weights.
    return " + ".join(
        [f"{model.intercept:.6f}D", *(f"{w:.6f}D * ({sql})" for w, sql in weighted)]
    )


def _sum_of_inverses(degree: str) -> str:
    """Summed in fixed point, so that the order of the rows cannot change the last digits."""
    return f"sum(1000000000 DIV {degree}) / 1e9"
