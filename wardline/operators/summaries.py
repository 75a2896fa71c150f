"""Incremental aggregation of measurements.

An aggregation's *state* is a set of partial aggregate columns merged by sum or max, with null as the
identity. The same definition therefore supports full-table aggregation, incremental updates to a stored
table, point-in-time running totals and streaming. Means are computed and rounded only in the final step.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, try_divide

from wardline.functions.columns import is_true
from wardline.functions.numbers import SUM_UNIT, round_stably
from wardline.functions.text import contains_keyword
from wardline.operators.projection import to_numeric
from wardline.schema import Schema


@dataclass(frozen=True)
class State:
    """The schema of an aggregation state, split into columns merged by sum and columns merged by max."""

    sums: Schema = field(default_factory=dict)
    maxima: Schema = field(default_factory=dict)

    def __add__(self, other: "State") -> "State":
        return State({**self.sums, **other.sums}, {**self.maxima, **other.maxima})

    @property
    def columns(self) -> Schema:
        return {**self.sums, **self.maxima}

    def blank(self) -> dict[str, Column]:
        """Return the empty state, with a typed null for each column."""
        return {
            name: lit(None).cast(data_type) for name, data_type in self.columns.items()
        }

    def merge(self, states: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Merge states into one row per key, with partial aggregation before the shuffle."""
        return states.groupBy(*keys).agg(
            *(agg_expr.alias(name) for name, agg_expr in self._totals().items())
        )

    def running(self, states: DataFrame, window: WindowSpec) -> DataFrame:
        """Replace each row's state with the merged state of its window."""
        return states.withColumns(
            {name: agg_expr.over(window) for name, agg_expr in self._totals().items()}
        )

    def plus(self, other: Column) -> dict[str, Column]:
        """Merge a row's state columns with the state in the struct ``other``."""
        return {
            **{
                name: coalesce(col(name) + other[name], name, other[name])
                for name in self.sums
            },
            **{name: greatest(name, other[name]) for name in self.maxima},
        }

    def _totals(self) -> dict[str, Column]:
        return {
            **{name: F.sum(name) for name in self.sums},
            **{name: F.max(name) for name in self.maxima},
        }


class Aggregator(ABC):
    """Base class for aggregating rows into a mergeable state and deriving features from it."""

    @property
    @abstractmethod
    def state(self) -> State:
        """The schema of the aggregation state."""

    @abstractmethod
    def row_states(
        self, df: DataFrame, passthrough_cols: Sequence[Column | str]
    ) -> DataFrame:
        """Return each row's initial state along with ``passthrough_cols``."""

    @abstractmethod
    def features(self) -> dict[str, Column]:
        """Return the feature expressions for a merged state, which may be all null."""

    def states(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the merged state for each key."""
        return self.state.merge(self.row_states(df, keys), keys)

    def feature_columns(self) -> list[Column]:
        """Return ``features`` as aliased columns for use in ``select``."""
        return [expr.alias(name) for name, expr in self.features().items()]

    def summarize(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the features for each key in a single pass over ``df``."""
        return self.states(df, keys).select(*keys, *self.feature_columns())


@dataclass(frozen=True)
class KeywordAggregator(Aggregator):
    """Count rows (null if there are none) and flag each keyword's presence in ``column`` as ``has_<keyword>``."""

    column: str
    keywords: tuple[str, ...]
    count_as: str

    @property
    def flags(self) -> dict[str, str]:
        """The flag column name for each keyword."""
        return {keyword: f"has_{keyword}" for keyword in self.keywords}

    @property
    def state(self) -> State:
        return State(
            sums={self.count_as: "bigint"},
            maxima=dict.fromkeys(self.flags.values(), "boolean"),
        )

    def row_states(
        self, df: DataFrame, passthrough_cols: Sequence[Column | str]
    ) -> DataFrame:
        flag_cols = (
            contains_keyword(self.column, keyword).alias(flag)
            for keyword, flag in self.flags.items()
        )
        return df.select(
            *passthrough_cols, lit(1).cast("bigint").alias(self.count_as), *flag_cols
        )

    def features(self) -> dict[str, Column]:
        flags = {flag: is_true(col(flag)) for flag in self.flags.values()}
        return {self.count_as: col(self.count_as), **flags}


@dataclass(frozen=True)
class MeasureAggregator(Aggregator):
    """Compute ``<measure>_mean``, rounded to two decimal places, and ``<measure>_max`` over valid readings.

    Sums in the state are stored in units of ``SUM_UNIT``.
    """

    measures: tuple[str, ...]
    round_max: bool = False

    @property
    def state(self) -> State:
        measure_states = (
            State(
                {f"{measure}_sum": "double", f"{measure}_count": "bigint"},
                {f"{measure}_max": "double"},
            )
            for measure in self.measures
        )
        return sum(measure_states, State())

    def row_states(
        self, df: DataFrame, passthrough_cols: Sequence[Column | str]
    ) -> DataFrame:
        state_cols = []
        for measure in self.measures:
            reading = col(measure)
            state_cols += [
                (reading / SUM_UNIT).alias(f"{measure}_sum"),
                isnotnull(reading).cast("bigint").alias(f"{measure}_count"),
                reading.alias(f"{measure}_max"),
            ]
        return to_numeric(df, self.measures).select(*passthrough_cols, *state_cols)

    def features(self) -> dict[str, Column]:
        features = {}
        for measure in self.measures:
            max_value = col(f"{measure}_max")
            features[f"{measure}_mean"] = round_stably(
                try_divide(f"{measure}_sum", f"{measure}_count") * SUM_UNIT
            )
            features[f"{measure}_max"] = (
                F.round(max_value, 2) if self.round_max else max_value
            )
        return features
