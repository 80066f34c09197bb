"""Reweight a corpus to a target mixture by entropy balancing, using only DataFrame operations.

Among all sampling rates that meet each group's token target, entropy balancing picks those
closest to sampling every document once. The solution is an exponential tilt,

    rate = min(max_copies, exp(document token count * sum of its groups' Lagrange multipliers)),

whose multipliers minimize a convex dual. Spark aggregates the dual, its gradient and its curvature for each
Newton step. Groups may overlap, such as sources and languages; a *cell* is one combination of groups.
Only per-cell aggregates are collected to the driver, and the documents themselves are never shuffled.
"""

import itertools
import json
import math
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from touchline.functions.arrays import array_literal
from touchline.llm.columns import hash_uniform, unique_column_name
from touchline.llm.rounding import round_to_copies, plan_rounding
from touchline.session import materialize, scratch_folder

# The multipliers are model parameters that are collected and broadcast, so the number of cells is limited.
MAX_CELLS = 200_000

_MAX_EVALUATIONS = 100

Weights = Mapping[str | None, float]


def assign_cyclic_weights(
    documents: DataFrame, column: str, pattern: Sequence[float]
) -> Weights:
    """Assign the weights in ``pattern`` round-robin to a column's distinct values, sorted by code point, nulls last."""
    values = [
        value
        for (value,) in _collect_bounded(
            documents.select(col(column).cast("string")).distinct()
        )
    ]
    return dict(
        zip(
            sorted(values, key=lambda value: (value is None, value)),
            itertools.cycle(pattern),
        )
    )


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_copies: int
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each group at ``max_copies`` times its size and redistributing the excess."""
    limits = np.where(weights > 0, sizes * float(max_copies), 0.0)
    is_capped = limits == 0
    while not is_capped.all():
        targets = np.where(
            is_capped,
            limits,
            (total - limits[is_capped].sum()) * weights / weights[~is_capped].sum(),
        )
        if (targets <= limits).all():
            return targets
        is_capped |= targets > limits
    return limits


def compute_mix(
    documents: DataFrame,
    weights: Mapping[str, Weights],
    size: Column,
    id_column: str = "doc_id",
    budget: float = 1.0,
    max_copies: int = 3,
    unit: Literal["document", "token"] = "document",
    tolerance: float = 1e-6,
    seed: int = 0,
    output: str = "mix",
) -> DataFrame:
    """Compute the number of copies of each document for a mix of ``budget`` times the corpus's token count.

    ``weights`` maps each balanced column to the weights of its values, keyed as strings. Null is treated as a regular
    value, and values without a weight are excluded from the mix. Each group's expected token count meets its
    target within the relative ``tolerance``; conflicting targets across columns raise ``ValueError``.
    A cell's sampled token count differs from its expected count by at most half its largest document.

    With ``unit="document"`` entropy is measured over documents, so as few as possible change and long ones change
    most. With ``unit="token"`` it is measured over tokens, and all documents in a cell get the same rate.

    All rows are preserved. The struct column ``output`` is added, replacing any column of that name, with fields
    ``size``, ``rate``, ``copies``, and ``<column>_size`` and ``<column>_target`` for the row's group in each balanced
    column. Null or negative sizes are treated as 0, and those documents get no copies. Rows with the same id (including
    null), size and groups are sampled together, as if they were one larger document. Empty input gives empty output.
    """
    if (
        budget < 0
        or max_copies < 1
        or any(weight < 0 for values in weights.values() for weight in values.values())
    ):
        raise ValueError(
            "weights and budget must not be negative, and max_copies must be at least 1"
        )
    if not weights or unit not in ("document", "token"):
        raise ValueError(
            'give weights for at least one column, and "document" or "token" as the unit'
        )
    spark = documents.sparkSession
    size = greatest(size.cast("long"), lit(0))
    cell_key = to_json(array(*(col(column).cast("string") for column in weights)))
    draw = hash_uniform(lit(seed), id_column)

    with scratch_folder(spark, "mixing") as folder:
        doc_sizes = materialize(
            documents.select(
                cell_key.alias("groups"), size.alias("size"), draw.alias("draw")
            ),
            folder,
        )
        cells = sorted(_collect_bounded(doc_sizes.groupBy("groups").agg(F.sum("size"))))
        constraints = _MixConstraints(cells, weights, budget, max_copies)
        cell_lookup = spark.range(1).select(inline(constraints.cell_records()))
        doc_sizes = doc_sizes.filter("size > 0").join(
            broadcast(cell_lookup.select("groups", "cell")), "groups"
        )

        size_histogram = materialize(doc_sizes.groupBy("cell", "size").count(), folder)
        tilts = _minimize_dual(
            constraints,
            lambda tilts: _compute_dual_terms(size_histogram, constraints, tilts, unit),
            tolerance,
        )
        rate = constraints.rate(
            col("cell"), _exponent(col("cell"), col("size"), tilts, unit)
        )
        plan = plan_rounding(doc_sizes.withColumn("rate", rate), cell_lookup, folder)

    plan_column = unique_column_name(documents, "plan")
    size_column = unique_column_name(documents, "size")
    cell_plan = col(plan_column)
    doc_tokens = col(size_column)
    rate = when(
        doc_tokens > 0,
        constraints.rate(
            cell_plan["cell"], _exponent(cell_plan["cell"], doc_tokens, tilts, unit)
        ),
    ).otherwise(0.0)
    decision = struct(
        doc_tokens.alias("size"),
        rate.alias("rate"),
        round_to_copies(rate, draw, cell_plan).alias("copies"),
        *(cell_plan[name].alias(name) for name in constraints.figures),
    )
    joined = documents.withColumn(size_column, size).join(
        plan.select(struct("*").alias(plan_column)), cell_key == cell_plan["groups"]
    )
    return joined.withColumn(output, decision).drop(
        *{plan_column, size_column} - {output}
    )


def resample_documents(
    documents: DataFrame, id_column: str = "doc_id", decision: str = "mix"
) -> DataFrame:
    """Replicate each row by its copy count from ``compute_mix``, then shuffle to spread out sources and copies."""
    copy_column = unique_column_name(documents, "copy")
    replicated = documents.filter(col(decision)["copies"] > 0)
    replicated = replicated.withColumn(
        copy_column, explode(sequence(lit(1), col(decision)["copies"]))
    ).drop(decision)
    shuffle_key = xxhash64(id_column, copy_column)
    return (
        replicated.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .drop(copy_column)
    )


def _collect_bounded(df: DataFrame) -> list:
    rows = df.take(MAX_CELLS + 1)
    if len(rows) > MAX_CELLS:
        raise ValueError(
            f"the balanced columns have over {MAX_CELLS} combinations of values; group them first"
        )
    return rows


class _MixConstraints:
    """The constraints of a mix: per-group ``sizes`` and ``targets``, and each cell's group membership."""

    def __init__(
        self,
        cells: list,
        weights: Mapping[str, Weights],
        budget: float,
        max_copies: int,
    ):
        self.names = [name for name, _ in cells]
        self.max_copies = max_copies
        token_counts = np.array([count for _, count in cells], float)
        cell_values = [json.loads(name) for name in self.names]
        self.sizes = np.zeros(0)
        self.targets = np.zeros(0)
        self.figures = {}
        members = []
        for column_index, (column, column_weights) in enumerate(weights.items()):
            group_id_by_value = {}
            group_ids = np.array(
                [
                    group_id_by_value.setdefault(
                        cell[column_index], len(group_id_by_value)
                    )
                    for cell in cell_values
                ],
                int,
            )
            sizes = np.bincount(group_ids, token_counts)
            group_weights = np.array(
                [column_weights.get(value, 0) for value in group_id_by_value], float
            )
            targets = compute_capped_targets(
                sizes, group_weights, budget * token_counts.sum(), max_copies
            )
            self.figures |= {
                f"{column}_size": sizes[group_ids].astype(np.int64),
                f"{column}_target": targets[group_ids],
            }
            members.append(group_ids + len(self.sizes))
            self.sizes, self.targets = np.append(self.sizes, sizes), np.append(
                self.targets, targets
            )
        self.members = np.array(members)

        # No finite multiplier excludes or saturates a group, so the cells of such groups get a fixed rate.
        is_excluded = (self.targets == 0)[self.members].any(axis=0)
        is_saturated = (self.targets == self.sizes * max_copies)[self.members].any(
            axis=0
        )
        self._fixed_rates = np.where(
            is_excluded, 0.0, np.where(is_saturated, float(max_copies), None)
        ).tolist()

    def cell_records(self) -> Column:
        fields = {"groups": self.names, "cell": range(len(self.names))}
        fields |= {name: values.tolist() for name, values in self.figures.items()}
        types = ["string", "int", *["long", "double"] * len(self.members)]
        schema = ", ".join(
            f"`{name}`: {data_type}" for name, data_type in zip(fields, types)
        )
        return array_literal(
            [dict(zip(fields, row)) for row in zip(*fields.values())],
            f"struct<{schema}>",
        )

    def per_group(self, cell_values: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(group_ids, cell_values, len(self.sizes))
            for group_ids in self.members
        )

    def per_cell(self, group_values: np.ndarray) -> np.ndarray:
        return group_values[self.members].sum(axis=0)

    def fixed_rate(self, cell: Column) -> Column:
        return array_literal(self._fixed_rates, "double")[cell]

    def rate(self, cell: Column, exponent: Column) -> Column:
        return coalesce(
            self.fixed_rate(cell), least(exp(exponent), lit(float(self.max_copies)))
        )


def _tilt_multiplier(size: Column, unit: str) -> Column:
    return size.cast("double") if unit == "document" else lit(1.0)


def _exponent(cell: Column, size: Column, tilts: np.ndarray, unit: str) -> Column:
    return array_literal(tilts.tolist(), "double")[cell] * _tilt_multiplier(size, unit)


def _compute_dual_terms(
    size_histogram: DataFrame,
    constraints: _MixConstraints,
    tilts: np.ndarray,
    unit: str,
) -> np.ndarray:
    """Compute each cell's dual term, and its gradient (the expected token count) and curvature with respect to the tilt."""
    cell, size = col("cell"), col("size")
    tilt_scale = _tilt_multiplier(size, unit)
    exponent = _exponent(cell, size, tilts, unit)
    expected_tokens = col("count") * size * constraints.rate(cell, exponent)
    is_free = constraints.fixed_rate(cell).isNull()
    log_cap_ratio = exponent - math.log(constraints.max_copies)
    cell_totals = size_histogram.groupBy("cell").agg(
        F.sum(
            expected_tokens
            / tilt_scale
            * when(is_free, 1 + greatest(log_cap_ratio, lit(0.0))).otherwise(exponent)
        ),
        F.sum(expected_tokens),
        F.sum(
            when(
                is_free & (log_cap_ratio <= 0), expected_tokens * tilt_scale
            ).otherwise(0.0)
        ),
    )
    terms = np.zeros((3, len(tilts)))
    for cell_id, *values in cell_totals.toDF(
        "cell", "dual", "tokens", "curvature"
    ).collect():
        terms[:, cell_id] = values
    return terms


def _minimize_dual(
    constraints: _MixConstraints,
    evaluate: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
) -> np.ndarray:
    """Minimize the dual using damped Newton steps with backtracking line search, and return each cell's tilt."""
    multipliers = step = np.zeros(len(constraints.targets))
    best_objective, step_scale = np.inf, None
    for _ in range(_MAX_EVALUATIONS):
        candidate = multipliers + step
        dual, expected_tokens, curvature = evaluate(constraints.per_cell(candidate))
        gradient = constraints.per_group(expected_tokens) - constraints.targets
        if (np.abs(gradient) <= tolerance * constraints.targets).all():
            # Spark's summation order is nondeterministic. Round off the affected digits so results are reproducible.
            return np.array(
                [float(f"{tilt:.9e}") for tilt in constraints.per_cell(candidate)]
            )
        objective = dual.sum() - candidate @ constraints.targets
        # The negated entropy of any feasible rates bounds the dual from below, so past this limit the targets are infeasible.
        if objective < -constraints.sizes.sum() * constraints.max_copies**2:
            break
        if objective > best_objective + 1e-12 * abs(best_objective):
            step = step / 2
            continue
        if step_scale is None:
            step_scale = (constraints.per_group(expected_tokens) + 1) / (
                constraints.per_group(curvature) + 1
            )
        multipliers, best_objective = candidate, objective
        # The dual is almost flat where most rates are capped. Damping lets a multiplier at most double per step.
        damping = (np.abs(gradient) + 1e-9) / (step_scale + np.abs(multipliers))
        step = -_solve_newton_system(constraints, curvature, damping, gradient)
    raise ValueError(
        f"no rates of at most {constraints.max_copies} copies meet all targets at once"
    )


def _solve_newton_system(
    constraints: _MixConstraints,
    curvature: np.ndarray,
    damping: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve the Newton system by matrix-free conjugate gradients. A single balanced column takes one iteration."""
    diagonal = constraints.per_group(curvature) + damping
    solution = np.zeros(len(gradient))
    residual = gradient.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(2 * len(gradient)):
        hessian_product = (
            constraints.per_group(curvature * constraints.per_cell(direction))
            + damping * direction
        )
        step_size = error / (direction @ hessian_product)
        solution += step_size * direction
        residual -= step_size * hessian_product
        error, previous_error = residual @ (residual / diagonal), error
        if error <= 1e-16 * initial_error:
            break
        direction = residual / diagonal + error / previous_error * direction
    return solution
