"""L2-regularised logistic regression, used as a baseline for the boosted trees."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import checkpoint, create_local_dataframe
from emberline.sources.table import Table
from emberline.trace import FEATURES

_MAX_STEPS = 100
_PRECISION = 1e-13


class Term(NamedTuple):
    """A model term for feature x, scaled to (ln(1 + x) - mean) / deviation, or 0 if constant."""

    feature: str
    mean: float
    deviation: float
    coefficient: float = 0.0

    def scaled(self) -> Column:
        centred = F.log1p(self.feature) - self.mean
        return centred / self.deviation if self.deviation else F.lit(0.0)


@dataclass(frozen=True)
class LogisticModel:
    terms: tuple[Term, ...]
    intercept: float

    @classmethod
    def fit(cls, train_df: DataFrame, penalty: float = 0.005) -> LogisticModel | None:
        """Fit by minimising the mean log loss plus `penalty` times the sum of squared coefficients.

        Return None unless both classes are present.
        """
        has_variance = {
            name: F.min(name) < F.max(name) for name in (*FEATURES, "label")
        }
        moment_exprs = (
            F.struct(
                F.avg(F.log1p(name)),
                F.when(has_variance[name], F.stddev_pop(F.log1p(name))).otherwise(0),
            )
            for name in FEATURES
        )
        has_both_labels, *moments = train_df.agg(
            has_variance["label"], *moment_exprs
        ).first()
        if not has_both_labels:
            return None

        terms = [Term(name, *stats) for name, stats in zip(FEATURES, moments)]
        inputs = F.array(F.lit(1.0), *(term.scaled() for term in terms))
        examples_df = checkpoint(train_df.groupBy(inputs.alias("x"), "label").count())
        intercept, *coefficients = _solve_newton(
            examples_df, np.array([0] + [2 * penalty] * len(terms))
        )
        return cls(
            tuple(t._replace(coefficient=c) for t, c in zip(terms, coefficients)),
            intercept,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        table = Table(spark, path)
        terms = {row.feature: Term(*row) for row in table.read().take(len(FEATURES))}
        return cls(tuple(terms[name] for name in FEATURES), table.notes["intercept"])

    def save(self, spark: SparkSession, path: str) -> None:
        schema = "feature string, mean double, deviation double, coefficient double"
        terms_df = create_local_dataframe(spark, self.terms, schema).coalesce(1)
        Table(spark, path).replace(terms_df, intercept=self.intercept)

    def probability(self) -> Column:
        margin = sum(
            (t.coefficient * t.scaled() for t in self.terms), F.lit(self.intercept)
        )
        return 1 / (1 + F.exp(-margin))


def fit_platt_scaling(
    df: DataFrame, score: Column, penalty: float = 1e-4
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate `score` to the log-odds of `label` (Platt, 1999).

    The small L2 `penalty` keeps both finite when the score perfectly separates the classes.
    """
    examples_df = checkpoint(
        df.select(F.array(score, F.lit(1.0)).alias("x"), "label")
        .groupBy("x", "label")
        .count()
    )
    slope, intercept = _solve_newton(examples_df, np.full(2, 2 * penalty))
    return slope, intercept


def _solve_newton(examples_df: DataFrame, ridge: np.ndarray) -> list[float]:
    """Solve for the weights of the inputs `x` by Newton's method, with one aggregation per step.

    With ten inputs, this converges to full precision in about seven passes over the data, compared
    with about a hundred for MLlib's L-BFGS.
    """
    weights, step, best_loss = np.zeros(len(ridge)), np.zeros(len(ridge)), math.inf
    for _ in range(_MAX_STEPS):
        margin_sql = " + ".join(
            f"{weight!r}D * x[{i}]" for i, weight in enumerate(weights.tolist())
        )
        exprs = {
            "loss": "greatest(margin, 0) - label * margin + log1p(exp(-abs(margin)))",
            "slope": "(p - label) * xi",
        } | {f"curvature_{j}": f"p * (1 - p) * xi * x[{j}]" for j in range(len(ridge))}
        stats_df = (
            examples_df.selectExpr(
                "*", f"{margin_sql} AS margin", "1 / (1 + exp(-margin)) AS p"
            )
            .select("*", F.posexplode("x").alias("i", "xi"))
            .groupBy("i")
            .agg(
                *(
                    F.expr(f"sum(count * ({sql})) / sum(count) AS {n}")
                    for n, sql in exprs.items()
                )
            )
        )
        stats = np.array(sorted(stats_df.collect()))
        loss = stats[0, 1] + ridge @ weights**2 / 2
        if loss > best_loss + _PRECISION:
            step /= 2
            weights += step
            continue
        best_loss = loss
        step = np.linalg.solve(
            stats[:, 3:] + np.diag(ridge), stats[:, 2] + ridge * weights
        )
        weights -= step
        if step @ step < _PRECISION:
            return weights.tolist()
    raise ArithmeticError(f"The logistic model did not converge in {_MAX_STEPS} steps.")
