"""Weighted PIN co-occurrence across partners, computed without enumerating each partner's PIN pairs."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, collect_list, struct


def pin_products(
    partner_pins: DataFrame, value: Column, partners_per_block: int = 512
) -> DataFrame:
    """Return `pin_code`, `other_pin` and the `product` of their values, summed over their shared partners.

    `partner_pins` has one row per partner and PIN. With a value of 1, the product counts shared partners. Tasks
    compute the Gram matrix of each block of the partner-by-PIN matrix, and Spark sums the results. The output has
    both orderings of each pair, plus self-pairs. Its size scales with the number of PINs, not of partners.
    """

    def compute_gram_matrix(block: pa.ListArray) -> pd.DataFrame:
        entries = block.flatten()
        pins, pin_indices = np.unique(entries.field("pin_code"), return_inverse=True)
        matrix = np.zeros((len(block), len(pins)))
        matrix[np.repeat(np.arange(len(block)), block.value_lengths()), pin_indices] = (
            entries.field("value")
        )
        gram = matrix.T @ matrix
        row_idx, col_idx = gram.nonzero()
        return pd.DataFrame(
            {
                "pin_code": pins[row_idx],
                "other_pin": pins[col_idx],
                "product": gram[row_idx, col_idx],
            }
        )

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), partners_per_block):
                yield pa.RecordBatch.from_pandas(
                    compute_gram_matrix(
                        batch["entries"].slice(start, partners_per_block)
                    )
                )

    return (
        partner_pins.groupBy("partner_id")
        .agg(
            collect_list(struct("pin_code", value.cast("double").alias("value"))).alias(
                "entries"
            )
        )
        .select("entries")
        # Nearby partners share PINs, so sorting reduces the number of matrix columns per block.
        .sortWithinPartitions(array_min("entries.pin_code"))
        .mapInArrow(
            multiply_blocks, "pin_code bigint, other_pin bigint, product double"
        )
        .groupBy("pin_code", "other_pin")
        .agg(F.sum("product").alias("product"))
    )
