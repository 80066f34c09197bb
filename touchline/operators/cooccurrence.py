"""Count item co-occurrences in baskets without exploding each basket into pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A batch with more distinct items than this is split in half to bound the matrix size per task.
_MAX_ITEMS_PER_PRODUCT = 1024


def count_co_occurrences(
    baskets: DataFrame, items_col: str, weight: Column | float = 1.0
) -> DataFrame:
    """Sum the ``weight`` of the baskets that contain both ``item_a`` and ``item_b``, for a <= b.

    ``items_col`` names an array of distinct integer ids. Each task computes the Gram matrix of each
    batch's basket-by-item matrix, and only those partial sums are shuffled.
    """
    return (
        baskets.select(
            col(items_col).cast("array<bigint>"),
            lit(weight).cast("double").alias("weight"),
        )
        .mapInArrow(_partial_sums, "item_a bigint, item_b bigint, weight double")
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("weight"))
    )


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        baskets, weights = batch.columns
        item_ids, item_indices = np.unique(
            baskets.flatten().to_numpy(), return_inverse=True
        )
        if len(item_ids) > _MAX_ITEMS_PER_PRODUCT and len(batch) > 1:
            midpoint = len(batch) // 2
            yield from _partial_sums(
                iter([batch.slice(0, midpoint), batch.slice(midpoint)])
            )
            continue
        incidence_matrix = np.zeros((len(batch), len(item_ids)))
        incidence_matrix[
            np.repeat(np.arange(len(batch)), baskets.value_lengths().to_numpy()),
            item_indices,
        ] = 1
        pair_weights = np.triu(
            (incidence_matrix.T * weights.to_numpy()) @ incidence_matrix
        )
        a, b = np.nonzero(pair_weights)
        yield pa.record_batch(
            {"item_a": item_ids[a], "item_b": item_ids[b], "weight": pair_weights[a, b]}
        )
