"""Filter large tables by a set of IDs, avoiding a shuffle where possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, shiftright
from pyspark.sql.types import IntegralType

from wardline.functions.columns import named, quoted
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables

MAX_BROADCAST_WORDS = 2_000_000


def filter_tables_by_ids(
    tables: Tables,
    ids_df: DataFrame,
    key: str,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> dict[str, DataFrame]:
    """Filter each table to rows whose key is in ``ids_df``. Duplicates are preserved and null keys never match.

    A plain semi join shuffles and sorts every table once the IDs exceed a few megabytes, so integer IDs are
    encoded as an exact sparse bitmap, with one word per non-empty range of 64 values. The bitmap is broadcast if
    it has at most ``max_broadcast_words`` words. Otherwise a shuffle hash join gives the same result without a sort.
    """
    key_types = (
        df.select(named(key)).schema[0].dataType for df in (ids_df, *tables.values())
    )
    if not all(isinstance(key_type, IntegralType) for key_type in key_types):
        return {
            name: df.join(ids_df, key, "left_semi").select(*map(quoted, df.columns))
            for name, df in tables.items()
        }
    key_col = named(key).cast("bigint")
    word_index = shiftright(key_col, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_col.bitwiseAND(63).cast("int")
    )
    bitmap_df = materialize(
        ids_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    bitmap_df = bitmap_df.hint(
        "broadcast" if bitmap_df.count() <= max_broadcast_words else "shuffle_hash"
    )
    is_member = (word_index == bitmap_df["_word"]) & (
        bitmap_df["_bits"].bitwiseAND(bit_mask) != 0
    )
    return {
        name: df.join(bitmap_df, is_member, "left_semi") for name, df in tables.items()
    }
