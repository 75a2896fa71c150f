"""Deterministic, bounded-size sampling for fitting small models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_NUM_HASH_BUCKETS = 1 << 50


def hashed_sample(
    df: DataFrame, key_cols: Sequence[str], size: int, total: int | None = None
) -> DataFrame:
    """Return up to ``size`` rows with the lowest key hashes, deduplicated on ``key_cols``.

    A top-k alone would send ``size`` rows from every partition to one task, so the input is first filtered
    to about ``2 * size`` rows. This uses the row count ``total``, which is computed if not provided.
    """
    bucket = pmod(xxhash64(*key_cols), lit(_NUM_HASH_BUCKETS))
    fraction = 2 * size / max(df.count() if total is None else total, 1)
    return (
        df.filter(bucket < fraction * _NUM_HASH_BUCKETS)
        .dropDuplicates(list(key_cols))
        .orderBy(bucket)
        .limit(size)
    )
