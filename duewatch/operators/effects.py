"""Ridge regression on two crossed factors, such as carrier and route.

Given the first factor's effects, the second factor's have a closed form. Substituting it leaves
one linear equation per level of the first factor. Conjugate gradient solves this system in about
ten iterations, where alternating updates take thousands. The solver is matrix-free and keeps all
vectors in DataFrames, collecting only a few sums per iteration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from duewatch.operators.skew import Lookup
from duewatch.sources.scratch import materialize


class NotConvergedError(ArithmeticError):
    """Raised when the solver hits its iteration limit before reaching the tolerance."""


def fit_ridge_effects(
    cells: DataFrame, penalty: float, tolerance: float = 1e-8, max_steps: int = 1000
) -> DataFrame:
    """Estimate the effect of each level, controlling for block effects.

    ``cells`` has one row per level and block, with the observation count in ``rows`` and the
    response sum in ``total``. Level and block effects minimize the squared errors plus ``penalty``
    times the squared effects. Every returned effect is within ``tolerance`` of the exact solution.
    """
    # Each window partition has at most one cell per level, regardless of the underlying row count.
    block_window = Window.partitionBy("block")
    row_count = col("rows").cast("double")
    block_weight = row_count / (F.sum(row_count).over(block_window) + penalty)
    cells = materialize(
        cells.select("level", "block", "rows", "total", block_weight.alias("pull"))
    )

    def remove_block_effects(values: Column) -> Column:
        return values - col("pull") * F.sum(values).over(block_window)

    initial = Lookup.derived(
        cells.withColumn("net", remove_block_effects(col("total")))
        .groupBy("level")
        .agg(
            (F.sum(row_count * (1 - col("pull"))) + penalty).alias("diagonal"),
            lit(0.0).alias("effect"),
            F.sum("net").alias("residual"),
        )
        .withColumn("direction", col("residual") / col("diagonal")),
        ["level"],
    )

    def add_matvec(state: DataFrame) -> DataFrame:
        """Add ``image``, the product of the system matrix and the search direction."""
        direction = Lookup(
            state.select("level", "direction"), initial.key, initial.size_bytes
        )
        cell_terms = direction.attach_to(cells, "inner").select(
            "level", remove_block_effects(row_count * col("direction")).alias("image")
        )
        ridge_terms = state.withColumn("image", penalty * col("direction"))
        sums = (
            F.sum(name).alias(name) for name in ridge_terms.columns if name != "level"
        )
        return (
            ridge_terms.unionByName(cell_terms, allowMissingColumns=True)
            .groupBy("level")
            .agg(*sums)
        )

    state = initial.rows
    for _ in range(max_steps):
        state, residual_norm = _conjugate_gradient_step(materialize(add_matvec(state)))
        # All eigenvalues are at least the penalty, so the residual norm bounds the error.
        if residual_norm <= penalty * tolerance:
            return state.select("level", "effect")
    raise NotConvergedError(f"the effects did not converge in {max_steps} steps")


def _conjugate_gradient_step(state: DataFrame) -> tuple[DataFrame, float]:
    """Run one Jacobi-preconditioned iteration and return the new state and residual norm."""
    residual = col("residual")
    matvec = col("image")
    direction = col("direction")
    products = (residual * residual, residual * matvec, matvec * matvec)
    ((curvature, raw_sums, preconditioned_sums),) = state.agg(
        F.sum(direction * matvec),
        array(*(F.sum(product) for product in products)),
        array(*(F.sum(product / col("diagonal")) for product in products)),
    ).collect()
    if not curvature:
        return state, 0.0
    step_size = preconditioned_sums[0] / curvature

    def next_squared_norm(sums: list[float]) -> float:
        """Reuse the current sums to save a pass; the floor guards against numeric cancellation."""
        return max(
            sums[0] - 2 * step_size * sums[1] + step_size**2 * sums[2], 1e-15 * sums[0]
        )

    residual = residual - step_size * matvec
    beta = next_squared_norm(preconditioned_sums) / preconditioned_sums[0]
    next_state = state.select(
        "level",
        "diagonal",
        (col("effect") + step_size * direction).alias("effect"),
        residual.alias("residual"),
        (residual / col("diagonal") + beta * direction).alias("direction"),
    )
    return next_state, next_squared_norm(raw_sums) ** 0.5
