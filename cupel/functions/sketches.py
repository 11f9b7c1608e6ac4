"""HyperLogLog sketches: bounded-size approximate distinct counts, mergeable without a rescan."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)
