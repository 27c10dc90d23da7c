"""Running sums computed in the scan order of each partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, xxhash64


def exclusive_running_sum(amount: Column, *keys: Column | str) -> Column:
    """Sum a non-negative ``amount`` over the consecutive preceding rows that have the same ``keys``.

    A window function would require a shuffle, and streaming queries support neither window functions nor Spark's row
    IDs. This implementation avoids the shuffle and transfers only two numbers per row out of the JVM.
    """

    @arrow_udf("long")
    def running_sum_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        last_key_hash, carry = None, 0
        for amounts, key_hashes in (
            (amounts.to_numpy(), key_hashes.to_numpy())
            for amounts, key_hashes in batches
        ):
            prefix_sums = np.cumsum(amounts) - amounts
            is_group_start = np.append(
                key_hashes[0] != last_key_hash, key_hashes[1:] != key_hashes[:-1]
            )
            prefix_sums -= np.maximum.accumulate(
                np.where(is_group_start, prefix_sums, -carry)
            )
            last_key_hash = key_hashes[-1]
            carry = prefix_sums[-1] + amounts[-1]
            yield pa.array(prefix_sums)

    return running_sum_udf.asNondeterministic()(amount.cast("long"), xxhash64(*keys))
