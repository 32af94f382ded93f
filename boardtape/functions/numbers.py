"""Numeric expressions that safely handle nulls, zeros and constant columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    lit,
    pmod,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)


def ramp_score(future: Column, base: Column, multiple: float) -> Column:
    """Scale ``future`` linearly from 0 at ``base`` to 1 at ``base * multiple``, clamped to that range."""
    scaled = try_divide(future - base, base * (multiple - 1))
    return (
        when(future > base * multiple, 1.0).when(future < base, 0.0).otherwise(scaled)
    )


def price_ratio(price: Column, base_price: Column) -> Column:
    """Return ``price / base_price``, or null unless both are positive."""
    return when((price > 0) & (base_price > 0), try_divide(price, base_price))


def correlation(x: str, y: str) -> Column:
    """Aggregate two non-null columns into their Pearson correlation, or null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def differs_beyond_tolerance(old: Column, new: Column, tolerance: float) -> Column:
    """Return whether the values differ by more than ``tolerance``, or exactly one of them is null."""
    return coalesce(F.abs(old - new) > tolerance, ~old.eqNullSafe(new))


def in_hash_sample(key_columns: list[str], fraction: float, salt: str) -> Column:
    """Return true for a hash-based ``fraction`` of keys, deterministic across runs and partitionings."""
    num_buckets = 1 << 32
    return (
        pmod(xxhash64(lit(salt), *key_columns), lit(num_buckets))
        < fraction * num_buckets
    )
