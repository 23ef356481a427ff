"""Deterministic sampling by hashing row keys. Results do not depend on row order, partitioning or retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)


def uniform_draw(key: str, seed: int, salt: str) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent draws."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11) / 2.0**53


def smallest_sample(key: str, seed: int, percents: Sequence[int]) -> Column:
    """Return the size, in percent, of the smallest nested sample that contains the row."""
    draw = uniform_draw(key, seed, "sample")
    return coalesce(
        *(when(draw < percent / 100, percent) for percent in sorted(percents))
    )


def assign_train_test(key: str, seed: int, test_fraction: float) -> Column:
    """Assign the row to 'test' with probability `test_fraction`, otherwise to 'train'."""
    return when(uniform_draw(key, seed, "split") < test_fraction, "test").otherwise(
        "train"
    )


def random_group(key: str, seed: int, salt: str, n_groups: int) -> Column:
    """Assign a uniformly distributed group id in [0, `n_groups`)."""
    return floor(uniform_draw(key, seed, salt) * n_groups).cast("int")
