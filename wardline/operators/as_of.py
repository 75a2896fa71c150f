"""Point-in-time (as-of) aggregation by key."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, lit, when

from wardline.functions.times import period_index
from wardline.operators.joins import lookup_join
from wardline.operators.projection import union_by_name
from wardline.operators.summaries import State, Aggregator
from wardline.sources.scratch import materialize


def compute_state_as_of(
    sources: Mapping[Aggregator, DataFrame],
    query_times: DataFrame,
    key_col: str,
    time_col: str,
    period: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Compute each source's aggregate state as of each distinct key and time in ``query_times``, inclusive.

    Avoids a range join and never sends all of a key's rows to one task. Time is bucketed into periods,
    and a single pass pre-aggregates the sources to one state per period, or per timestamp in periods
    that contain a query time. One cumulative window then runs across each key's periods, and a second
    continues within each period. ``period`` affects performance only, not results.
    """
    state = sum((aggregator.state for aggregator in sources), State())
    flagged_state = state + State(maxima={"_asked": "boolean"})
    is_queried = col("_asked")
    period_keys = [key_col, "_period"]
    period_expr = period_index(time_col, period)

    query_times = (
        query_times.select(key_col, time_col)
        .dropna()
        .withColumns({"_period": period_expr, "_asked": lit(True)})
    )
    query_periods = query_times.select(period_keys).distinct()

    def build_row_states(aggregator: Aggregator) -> DataFrame:
        bucketed_df = lookup_join(
            sources[aggregator].withColumn("_period", period_expr),
            query_periods.withColumn("_wanted", lit(True)),
            period_keys,
        )
        event_time = when(col("_wanted"), col(time_col)).alias(time_col)
        return aggregator.row_states(
            bucketed_df.dropna(subset=period_keys), [*period_keys, event_time]
        )

    partial_states = materialize(
        flagged_state.merge(
            union_by_name([*map(build_row_states, sources), query_times]),
            [*period_keys, time_col],
        )
    )

    prior_periods_window = (
        Window.partitionBy(key_col)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_states = (
        state.running(
            flagged_state.merge(partial_states, period_keys), prior_periods_window
        )
        .filter(is_queried)
        .drop("_asked")
    )

    # A period's opening state has a null timestamp, so it sorts before that period's partial states.
    timeline_df = union_by_name(
        [partial_states.filter(isnotnull(time_col)), opening_states]
    )
    running_window = (
        Window.partitionBy(*period_keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        state.running(timeline_df, running_window)
        .filter(is_queried)
        .select(key_col, time_col, *state.columns)
    )
