"""Equi-joins that tolerate skewed join keys.

No broadcast hints are used. Spark chooses between broadcast and shuffle joins from size statistics.
"""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import named, quoted
from wardline.session import default_settings

# By default Spark injects runtime Bloom filters only if the creation side is under 10 MB and the scan is over 10 GB.
_BLOOM_FILTER_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "32000000",
}


def enrich(base_df: DataFrame, lookup_dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Left join lookup tables with at most one row per key, preserving the base rows and column order.

    Unmatched base rows get nulls. Lookup columns with conflicting names are suffixed with ``_right``.
    """
    columns = list(base_df.columns)
    for lookup_df in lookup_dfs:
        aliases = {}
        for name in lookup_df.columns:
            if name != key:
                unique_name = name
                while unique_name in columns:
                    unique_name += "_right"
                aliases[name] = unique_name
                columns.append(unique_name)
        base_df = base_df.join(
            lookup_df.toDF(*(aliases.get(name, name) for name in lookup_df.columns)),
            key,
            "left",
        )
    return base_df.select(*map(quoted, columns))


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a lookup with few rows per key (``left``, ``inner``, ``left_semi`` or ``left_anti``).

    Adaptive query execution (AQE) uses shuffle statistics to split any number of hot keys across tasks,
    but it skips joins that share their partitioning with an upstream or downstream aggregation.
    Adding a hash of the keys to the join condition forces a separate shuffle, so skew handling applies.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup can't be a {how} join")
    dtypes = dict(fact_df.dtypes)
    key_hash = F.hash(*(named(key).try_cast(dtypes[key]) for key in keys))
    fact_df, lookup_df = (
        df.withColumn("_key_hash", key_hash) for df in (fact_df, lookup_df)
    )
    return fact_df.join(lookup_df, [*keys, "_key_hash"], how).drop("_key_hash")


def filter_by_ids(records: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the records whose key is in ``ids_df``, which may be of any size and contain duplicates."""
    return records.join(ids_df.select(key).distinct(), key, "left_semi").select(
        *map(quoted, records.columns)
    )


def enable_bloom_filter_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for joins with many unmatched rows on the large side.

    Unless the small side is broadcast, Spark prunes those rows before the shuffle with a 4 MB Bloom filter
    per join key. This requires the small side to be a filtered scan of a stored table. Beyond a few million
    keys the false positive rate rises, but the result is unchanged. The remaining rows use a shuffle hash
    join, avoiding a sort, as long as each partition of the small side is within the advisory size.
    """
    advisory_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    hash_join_settings = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size
    }
    return default_settings(spark, _BLOOM_FILTER_SETTINGS | hash_join_settings)
