"""Deterministic pseudo-random values, stable across runs and task retries regardless of row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, xxhash64

SEED = 42


def hash_flight_id(seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit hash of ``flight_id``. Distinct ids never collide."""
    return xxhash64(lit(seed), col("flight_id").cast("bigint"))
