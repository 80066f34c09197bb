"""Training utilities shared by the three classifiers: bounded sampling of labelled texts and an L-BFGS solver."""

import pickle
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, create_map, lit, struct, xxhash64

from touchline.llm.batches import sanitize_text, limit_arrow_batch_size
from touchline.llm.columns import hash_uniform

MAX_CLASSES = 1000

# Number of recent steps L-BFGS uses to approximate the inverse Hessian.
_LBFGS_HISTORY_SIZE = 8


class SampleLimits(NamedTuple):
    """Maximum row count and total text size, in bytes, of a training sample."""

    rows: int = 6000
    text_bytes: int = 16 << 20


def fit_on_sample(
    fit_fn: Callable[[pa.Array, pa.Table], tuple],
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    limits: SampleLimits,
    id_column: str,
    text_column: str,
) -> tuple:
    """Call ``fit_fn`` on a bounded sample of untruncated texts and their labels, and return its tuple of plain values.

    Training runs on an executor, so only the model is collected. Sampling and ordering are pseudorandom but
    deterministic. All labelled documents are used if they fit within ``limits``. Otherwise the sample is balanced
    across the values of ``label_column`` to preserve rare classes. Rows with a null id or label are dropped.
    """
    labels = labels.dropna(subset=[id_column, label_column])
    class_counts = labels.groupBy(label_column).count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_column} has over {MAX_CLASSES} values, which is too many for a class label"
        )
    count_by_class = create_map(*(lit(value) for row in class_counts for value in row))
    # Approximate each row's random rank within its class without sorting the class.
    approx_rank = hash_uniform(id_column) * (
        count_by_class[col(label_column)] if class_counts else 0
    )
    sampled_labels = labels.select(
        col(id_column).alias("id"),
        approx_rank.alias("turn"),
        struct("*").alias("labels"),
    )
    sampled_labels = (
        sampled_labels.filter(col("turn") < limits.rows)
        .distinct()
        .orderBy("turn", "labels")
        .limit(limits.rows)
    )
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sample = texts.join(broadcast(sampled_labels), "id").select(
        "turn", "labels", sanitize_text("text").alias("text")
    )
    sample = (
        sample.distinct()
        .repartition(1)
        .sortWithinPartitions("turn", xxhash64("labels", "text"))
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sampled_batches := list(_take_within_limits(limits, batches)):
            model = fit_fn(*_shuffle_sample(pa.Table.from_batches(sampled_batches)))
            sampled_batches.clear()
            pa.default_memory_pool().release_unused()
            yield pa.record_batch({"model": [pickle.dumps(model)]})

    limit_arrow_batch_size(documents.sparkSession)
    models = sample.mapInArrow(fit_partition, "model binary").collect()
    return (
        pickle.loads(models[0].model)
        if models
        else fit_fn(*_shuffle_sample(sample.limit(0).toArrow()))
    )


def _take_within_limits(
    limits: SampleLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Take rows in input order, skipping any that would exceed the row or byte limit."""
    remaining_rows, remaining_bytes = limits
    for batch in batches:
        selected_indices = []
        for index, length in enumerate(pc.binary_length(batch["text"]).to_pylist()):
            if remaining_rows and length <= remaining_bytes:
                remaining_rows = remaining_rows - 1
                remaining_bytes = remaining_bytes - length
                selected_indices.append(index)
        yield batch.take(np.array(selected_indices, int))


def _shuffle_sample(sample: pa.Table) -> tuple[pa.Array, pa.Table]:
    """Return the texts and labels, shuffled so that rare classes are not concentrated at the start."""
    sample = sample.take(np.random.default_rng(0).permutation(len(sample)))
    return sample["text"].combine_chunks(), pa.Table.from_struct_array(
        sample["labels"].combine_chunks()
    )


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 2:
            return np.column_stack(
                [self @ column for column in np.ascontiguousarray(dense.T)]
            )
        return np.bincount(
            self.rows, dense[self.columns] * self.values, self.shape[0]
        ).astype(float, copy=False)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    dimensions: int,
    tolerance: float,
) -> np.ndarray:
    """Minimize a non-negative loss with L-BFGS, starting from zero.

    ``objective`` returns the loss and its gradient. There is no iteration limit: the solver stops
    when the total relative loss reduction over the last three iterations is at most ``tolerance``.
    """
    params = np.zeros(dimensions)
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=3)
    while recent_losses[0] - loss > tolerance * max(loss, 1e-6) and gradient.any():
        recent_losses.append(loss)
        step = -_lbfgs_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from past (step, gradient delta) pairs."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ direction) / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - (gradient_delta @ direction) / (step @ gradient_delta)
        ) * step
    return direction
