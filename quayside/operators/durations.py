"""A linear model of load duration for each source kind: a fixed cost plus per-row and per-byte costs."""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.storage import materialize, materialize_with_metrics

_FIT_ITERATIONS = 4
_MIN_RUNS_PER_KIND = 6
_TYPICAL_ERROR = 0.2
_MIN_DURATION_SECONDS = 1e-6
# Features are treated as collinear if the determinant is below this fraction of the product of the diagonal.
_SINGULARITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DurationModel:
    """A duration model with coefficients in seconds per run, per 100,000 rows and per 100 MB.

    `by_kind` holds the three coefficients in `costs` for each source_kind with enough runs. `pooled` is fitted on
    all runs and is the fallback for null, rare and unseen kinds. It is None if there were no runs.
    """

    pooled: list[float] | None
    by_kind: DataFrame | None = None

    @classmethod
    def fit(cls, runs_df: DataFrame) -> "DurationModel":
        """Fit to source_kind, n_rows, size_bytes and actual_seconds by iteratively reweighted least squares.

        Residuals are relative to the prediction and outliers are downweighted, so neither the largest loads nor
        a hung run dominates the fit. Each iteration is one aggregation, regardless of the number of kinds.
        """
        kind = F.col("source_kind")
        runs_df = materialize(
            runs_df.select(kind, "n_rows", "size_bytes", "actual_seconds"), "timed-runs"
        )
        # Each run contributes once to the pooled fit (under the null kind) and once to its own kind.
        runs_df = runs_df.withColumn(
            "source_kind", F.explode(F.array_distinct(F.array(F.lit(None), kind)))
        )
        relative_error = F.abs(F.col("actual_seconds") / F.col("expected") - 1)
        sums = [
            F.expr(f"sum(weight * x[{row}] * x[{col}]) AS s{row}{col}")
            for row in range(3)
            for col in range(4)
        ]
        model = cls([1.0, 1.0, 1.0])
        for iteration in range(_FIT_ITERATIONS):
            huber_weight = (
                _TYPICAL_ERROR / F.greatest(relative_error, F.lit(_TYPICAL_ERROR))
                if iteration
                else F.lit(1.0)
            )
            weighted_df = model.predict(runs_df, "expected").select(
                kind,
                (huber_weight / F.col("expected") ** 2).alias("weight"),
                F.array(*_size_features(), "actual_seconds").alias("x"),
            )
            sums_df = weighted_df.groupBy(kind).agg(F.count("*").alias("n_runs"), *sums)
            costs_df = sums_df.filter(
                kind.isNull() | (F.col("n_runs") >= _MIN_RUNS_PER_KIND)
            ).select(kind, _solve_nonnegative_least_squares())
            pooled_aggs = {
                f"cost_{index}": F.max(F.when(kind.isNull(), F.col("costs")[index]))
                for index in range(3)
            }
            by_kind, metrics = materialize_with_metrics(
                costs_df, "duration-costs", **pooled_aggs
            )
            if metrics["cost_0"] is None:
                return cls(None)
            model = cls([metrics[name] for name in pooled_aggs], by_kind)
        return model

    def predict(
        self, runs_df: DataFrame, output_col: str = "predicted_seconds"
    ) -> DataFrame:
        """Add the seconds predicted from source_kind, n_rows and size_bytes: positive, or null if untrained."""
        if self.pooled is None:
            return runs_df.withColumn(output_col, F.lit(None).cast("double"))
        joined_df, costs = runs_df, F.lit(self.pooled)
        if self.by_kind is not None:
            joined_df, costs = runs_df.join(
                self.by_kind, "source_kind", "left"
            ), F.coalesce("costs", costs)
        seconds = sum(
            costs[index] * feature for index, feature in enumerate(_size_features())
        )
        return joined_df.select(
            *runs_df.columns,
            F.greatest(seconds, F.lit(_MIN_DURATION_SECONDS)).alias(output_col),
        )


def _size_features() -> list[Column]:
    return [
        F.lit(1.0),
        F.greatest("n_rows", F.lit(0)) / 1e5,
        F.greatest("size_bytes", F.lit(0)) / 1e8,
    ]


def _solve_nonnegative_least_squares() -> Column:
    """Solve for the best non-negative `costs`, given the normal equations in columns s00 to s23.

    Each subset of coefficients is solved by Cramer's rule with the rest fixed at zero, and the best fit is selected.
    Coefficients are rounded to five significant digits so the result does not depend on floating-point summation order.
    """
    candidates = []
    for active_set in (
        list(subset) for size in (1, 2, 3) for subset in combinations(range(3), size)
    ):
        determinant, costs = _determinant_sql(active_set, active_set), ["0D"] * 3
        for index in active_set:
            numerator_columns = [
                3 if column == index else column for column in active_set
            ]
            costs[index] = (
                f"try_divide({_determinant_sql(active_set, numerator_columns)}, {determinant})"
            )
        diagonal = " * ".join(f"s{index}{index}" for index in active_set)
        is_feasible = f"{determinant} > {_SINGULARITY_TOLERANCE} * {diagonal} AND least({', '.join(costs)}) >= 0"
        explained = " + ".join(f"{costs[index]} * s{index}3" for index in active_set)
        candidate = f"struct(float({explained}) AS explained, array({', '.join(costs)}) AS costs)"
        candidates.append(f"if({is_feasible}, {candidate}, NULL)")
    best_costs = F.expr(f"greatest({', '.join(candidates)}).costs")
    return F.transform(
        best_costs, lambda cost: F.format_string("%.4e", cost).cast("double")
    ).alias("costs")


def _determinant_sql(rows: list[int], columns: list[int]) -> str:
    if len(rows) == 1:
        return f"s{rows[0]}{columns[0]}"
    terms = (
        f"{'+-'[index % 2]} s{rows[0]}{column} * {_determinant_sql(rows[1:], columns[:index] + columns[index + 1 :])}"
        for index, column in enumerate(columns)
    )
    return f"({' '.join(terms)})"
