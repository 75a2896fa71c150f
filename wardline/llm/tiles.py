"""Partition the cross join within each group into tiles of bounded size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wardline.sources.scratch import SaveFn


def build_tiles(members: DataFrame, capacity: int, materialize: SaveFn) -> DataFrame:
    """Return tiles of ``probes`` and ``targets`` that cover each probe-target pair in a group exactly once.

    ``members`` has the columns ``group``, ``id``, ``weight``, ``is_probe``, ``is_target`` and ``value``;
    both output arrays contain values. Each side of a group is hashed into slices with a total weight of about
    ``capacity``, so a large group is spread over many tasks and pairs are never materialized as rows.
    """

    def slice_count(role_col: str) -> Column:
        return ceil(
            F.sum(when(col(role_col), least("weight", lit(capacity)))) / capacity
        )

    def assign_tiles(
        role_col: str,
        count_col: str,
        other_count_col: str,
        tile_fn: Callable[[Column, Column], Column],
    ) -> Column:
        slice_id = pmod(xxhash64("id", lit(role_col)), count_col)
        assignments = transform(
            sequence(lit(0), col(other_count_col) - 1), lambda i: tile_fn(slice_id, i)
        )
        return when(col(role_col), assignments).otherwise(array())

    def make_tile(row: Column, column: Column, as_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(as_probe).alias("as_probe")
        )

    # Materialize the counts first to isolate the join, so Spark can split the rows of a skewed group.
    slice_counts = members.groupBy("group").agg(
        slice_count("is_probe").alias("rows"), slice_count("is_target").alias("columns")
    )
    replicated = members.join(
        materialize(slice_counts.dropna(subset=["rows", "columns"])), "group"
    ).select(
        "group",
        "value",
        inline(
            concat(
                assign_tiles(
                    "is_probe",
                    "rows",
                    "columns",
                    lambda row, column: make_tile(row, column, True),
                ),
                assign_tiles(
                    "is_target",
                    "columns",
                    "rows",
                    lambda column, row: make_tile(row, column, False),
                ),
            )
        ),
    )
    tiles = replicated.groupBy("group", "row", "column").agg(
        collect_list(when(col("as_probe"), col("value"))).alias("probes"),
        collect_list(when(~col("as_probe"), col("value"))).alias("targets"),
    )
    return tiles.select("probes", "targets").filter(
        (size("probes") > 0) & (size("targets") > 0)
    )
