"""Ridge regression on two high-cardinality categorical factors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.joins import join_groups, with_group_totals
from gridlake.storage import materialize, drop_materialized

MAX_ITERATIONS = 1000


def fit_additive_effects(
    df: DataFrame,
    first: str,
    second: str,
    response: str,
    penalty: float,
    tolerance: float,
) -> tuple[DataFrame, DataFrame]:
    """Fit `response = mean + effect of first + effect of second`, with a ridge penalty.

    Returns one DataFrame per factor, with the columns `level`, `entries` and `effect`. Every effect
    is within `tolerance` of the exact solution. `first` should be the factor with more levels.

    MLlib would hold one coefficient per level in a single vector; here they stay distributed.
    The effects of `first` follow directly from those of `second`, leaving a reduced system that
    preconditioned conjugate gradients solve with two joins per iteration. The normal equations are
    diagonally dominant by `penalty`, so the largest residual divided by `penalty` bounds the error.
    """
    cell_totals = materialize(
        df.groupBy(F.expr(f"{first} AS a"), F.expr(f"{second} AS b")).agg(
            F.expr("count(*) AS n"), F.expr(f"double(sum({response})) AS total")
        )
    )
    mean = cell_totals.selectExpr("coalesce(sum(total) / sum(n), 0)").first()[0]
    cells = materialize(
        with_group_totals(
            cell_totals.selectExpr("a", "b", "n", f"total - n * {mean!r}D AS excess"),
            ["a"],
            F.expr(f"sum(n) + {penalty}D AS a_weight"),
            F.expr("sum(excess) AS a_excess"),
        )
    )
    initial_state = cells.groupBy("b").agg(
        F.expr("sum(n) AS entries"),
        F.expr(f"sum(n * (1 - n / a_weight)) + {penalty}D AS diagonal"),
        F.expr("sum(excess - n * a_excess / a_weight) AS residual"),
    )
    state = initial_state.selectExpr(
        "*", "0D AS effect", "residual / diagonal AS direction"
    )
    solution = _solve(cells, state, penalty, tolerance).select("b", "entries", "effect")
    first_effects = (
        cells.join(solution.drop("entries"), "b")
        .groupBy(F.expr("a AS level"))
        .agg(
            F.expr("sum(n) AS entries"),
            F.expr("sum((excess - n * effect) / a_weight) AS effect"),
        )
    )
    return first_effects, solution.withColumnRenamed("b", "level")


def _solve(
    cells: DataFrame, state: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    previous_state = state
    for _ in range(MAX_ITERATIONS):
        state = materialize(_with_matrix_vector_product(cells, state, penalty))
        drop_materialized(previous_state)
        previous_state = state
        # Expand the next residual's norm into these sums so each iteration aggregates only once.
        max_residual, residual_norm, curvature, cross_term, product_norm = (
            state.selectExpr(
                "coalesce(max(abs(residual)), 0)",
                "sum(residual * residual / diagonal)",
                "sum(direction * product)",
                "sum(residual * product / diagonal)",
                "sum(product * product / diagonal)",
            ).first()
        )
        if max_residual <= tolerance * penalty:
            return state
        alpha = residual_norm / curvature
        beta = (
            residual_norm - 2 * alpha * cross_term + alpha**2 * product_norm
        ) / residual_norm
        residual_sql = f"(residual - {alpha!r}D * product)"
        state = state.selectExpr(
            "b",
            "entries",
            "diagonal",
            f"effect + {alpha!r}D * direction AS effect",
            f"{residual_sql} AS residual",
            f"{residual_sql} / diagonal + {beta!r}D * direction AS direction",
        )
    raise ArithmeticError(
        f"the effects did not converge in {MAX_ITERATIONS} iterations"
    )


def _with_matrix_vector_product(
    cells: DataFrame, state: DataFrame, penalty: float
) -> DataFrame:
    """Add the `product` of the reduced system's matrix and the search direction."""
    a_totals = (
        cells.join(state.select("b", "direction"), "b")
        .groupBy("a")
        .agg(F.expr("sum(n * direction / a_weight) AS absorbed"))
    )
    b_totals = join_groups(cells, a_totals, ["a"]).groupBy("b")
    b_totals = b_totals.agg(F.expr("sum(n * absorbed) AS returned"))
    return state.join(b_totals, "b").selectExpr(
        *state.columns, f"(entries + {penalty}D) * direction - returned AS product"
    )
