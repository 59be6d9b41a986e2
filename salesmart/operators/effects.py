"""Additive effects of two categorical factors, each with any number of levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from salesmart.functions.columns import row_count
from salesmart.operators.joins import skew_join
from salesmart.sources.scratch import materialize


class NotConvergedError(RuntimeError):
    """Raised when the solver does not reach the requested tolerance within the iteration limit."""


def fit_two_way_effects(
    observations: DataFrame,
    first_factor: str,
    second_factor: str,
    outcome: str,
    *,
    penalty: float,
    tolerance: float,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit ``outcome = mean + first_factor effect + second_factor effect`` by ridge regression.

    Returns ``factor`` (the column's name), ``level``, ``observations`` and ``effect``, with
    every effect within ``tolerance`` of the exact minimiser. No input value may be null.

    MLlib would hold one coefficient per level in a single process. Here the observations are
    aggregated to one cell per pair of levels and the coefficients stay distributed. The first
    factor's effects follow from the second's in closed form, and the remaining equations are
    solved by conjugate gradients. The normal equations are diagonally dominant by ``penalty``,
    so each effect's error is bounded by the largest absolute residual divided by ``penalty``
    (Varah, 1975). That bound is the stopping criterion.
    """
    cells = materialize(
        observations.groupBy(
            col(first_factor).alias("first"), col(second_factor).alias("second")
        ).agg(row_count().alias("n"), F.sum(outcome).alias("total"))
    )
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    model = _NormalEquations(
        cells.withColumn("total", col("total") - mean * col("n")), penalty
    )

    second_effects = model.solve(tolerance * penalty, max_iterations)
    first_effects = model.first_effects(second_effects.select("second", "effect"))
    return _format_effects(first_effects, "first", first_factor).unionByName(
        _format_effects(second_effects, "second", second_factor)
    )


def _format_effects(effects: DataFrame, level_col: str, factor: str) -> DataFrame:
    return effects.select(
        lit(factor).alias("factor"),
        col(level_col).alias("level"),
        "observations",
        "effect",
    )


class _NormalEquations:
    """The normal equations over cells of ``first``, ``second``, ``n`` and centred ``total``."""

    def __init__(self, cells: DataFrame, penalty: float) -> None:
        self.cells = cells
        self.penalty = penalty

    def first_effects(self, second_effects: DataFrame) -> DataFrame:
        """Return the optimal effects of the first factor, given ``second`` and its ``effect``."""
        cells = skew_join(self.cells, second_effects, "second")
        return self._shrunk_means(cells, "total - n * effect")

    def solve(self, max_residual: float, max_iterations: int) -> DataFrame:
        """Solve for the second factor's effects by preconditioned conjugate gradients.

        Uses the recurrences of Chronopoulos and Gear (1989), which need one materialized table
        and one global aggregation per iteration. ``guess`` is the Jacobi-preconditioned residual,
        and each ``*_image`` is the product of the system matrix and the corresponding column.
        """
        explained = self._spread(self._shrunk_means(self.cells, "total"))
        state = materialize(
            explained.selectExpr(
                "second",
                "observations",
                f"observations + {self.penalty}D AS diagonal",
                "total - spread AS residual",
                "0D AS effect",
                "0D AS direction",
                "0D AS direction_image",
            )
        )
        alpha = prev_rho = None
        for _ in range(max_iterations):
            state = materialize(self._with_guess(state))
            residual_norm, rho, curvature = state.selectExpr(
                "max(abs(residual))",
                "sum(residual * guess)",
                "sum(guess * guess_image)",
            ).first()
            if residual_norm is None or residual_norm <= max_residual:
                return state

            beta = 0.0 if alpha is None else rho / prev_rho
            alpha = rho / (curvature - (beta * rho / alpha if beta else 0.0))
            prev_rho = rho
            direction = col("guess") + beta * col("direction")
            direction_image = col("guess_image") + beta * col("direction_image")
            state = state.withColumns(
                {
                    "effect": col("effect") + alpha * direction,
                    "residual": col("residual") - alpha * direction_image,
                    "direction": direction,
                    "direction_image": direction_image,
                }
            )
        raise NotConvergedError(
            f"The effects are still inexact after {max_iterations} iterations."
        )

    def _with_guess(self, state: DataFrame) -> DataFrame:
        state = state.withColumn("guess", col("residual") / col("diagonal"))
        cells = skew_join(self.cells, state.select("second", "guess"), "second")
        explained = self._spread(self._shrunk_means(cells, "n * guess")).select(
            "second", "spread"
        )
        matvec = col("residual") - col("spread")
        return (
            state.join(explained, "second")
            .withColumn("guess_image", matvec)
            .drop("spread")
        )

    def _shrunk_means(self, cells: DataFrame, total_expr: str) -> DataFrame:
        """Return the ridge-penalised mean per first-factor level, from the given cell totals."""
        return cells.groupBy("first").agg(
            F.sum("n").alias("observations"),
            (F.sum(expr(total_expr)) / (F.sum("n") + self.penalty)).alias("effect"),
        )

    def _spread(self, first_effects: DataFrame) -> DataFrame:
        """Return each second-factor level's total and the part explained by ``first_effects``."""
        cells = skew_join(self.cells, first_effects.select("first", "effect"), "first")
        return cells.groupBy("second").agg(
            F.sum("n").alias("observations"),
            F.sum("total").alias("total"),
            F.sum(col("n") * col("effect")).alias("spread"),
        )
