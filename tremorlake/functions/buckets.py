"""Hash bucketing of keys. Sorting Parquet files by bucket lets a lookup of a few keys skip most pages."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

NUM_BUCKETS = 4_096


def hash_bucket(key: Column | str) -> Column:
    return pmod(F.hash(key), lit(NUM_BUCKETS))


def in_buckets(buckets: Collection[int]) -> Column:
    """Return a pruning predicate on ``bucket``. A long list would skip no pages, so it matches all rows instead."""
    if not buckets or len(buckets) > NUM_BUCKETS // 4:
        return lit(bool(buckets))
    return expr(f"bucket IN ({', '.join(map(str, buckets))})")
