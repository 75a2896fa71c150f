"""Build the feature table by joining five clinical exports into one record per stay."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit

from wardline.functions.columns import quoted
from wardline.operators.dedup import keep_any, keep_first
from wardline.operators.joins import enrich
from wardline.operators.outcomes import is_expired
from wardline.operators.projection import (
    get_existing_columns,
    missing_to_null,
    require_columns,
    union_by_name,
)
from wardline.operators.summaries import KeywordAggregator, MeasureAggregator, State
from wardline.schema import CRITICAL_LABS, EXPIRED_FLAG, MORTALITY, STAY_ID, VITAL_SIGNS
from wardline.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSpec:
    """Source columns and aggregators for the feature table. The defaults match the ICU exports."""

    key: str = STAY_ID
    result_order: str = "resultid"
    mortality: str = MORTALITY
    labs: KeywordAggregator = KeywordAggregator(
        "labname", CRITICAL_LABS, count_as="lab_count"
    )
    vitals: MeasureAggregator = MeasureAggregator(VITAL_SIGNS)

    @property
    def state(self) -> State:
        """The mergeable aggregation state for the lab and vital-sign features."""
        return self.labs.state + self.vitals.state

    def row_states(
        self, labs_df: DataFrame, vitals_df: DataFrame, *extra_columns: Column | str
    ) -> DataFrame:
        """Union the per-row aggregation states of labs and vitals, dropping rows with a null key."""
        columns = [self.key, *extra_columns]
        df = union_by_name(
            [
                self.labs.row_states(labs_df, columns),
                self.vitals.row_states(vitals_df, columns),
            ]
        )
        return df.filter(isnotnull(self.key))

    def measured(self) -> list[Column]:
        """Return the lab and vital-sign feature columns derived from a merged state."""
        return self.labs.feature_columns() + self.vitals.feature_columns()

    def outcome_flag(self) -> Column:
        """Return the ``expired`` flag derived from the mortality column."""
        return is_expired(self.mortality).alias(EXPIRED_FLAG)


ICU_FEATURE_SPEC = FeatureSpec()


def build_stay_records(
    tables: Tables, spec: FeatureSpec = ICU_FEATURE_SPEC
) -> DataFrame:
    """Join each ``patient`` row to its first outcome row and, if provided, its severity variables."""
    lookup_dfs = []
    for name in ("apache_result", "apache_vars"):
        if name not in tables:
            continue
        lookup_df = tables[name]
        if spec.result_order in lookup_df.columns:
            lookup_dfs.append(
                keep_first(lookup_df, [spec.key], [spec.result_order]).drop(
                    spec.result_order
                )
            )
        elif lookup_df.columns != [spec.key]:
            lookup_dfs.append(keep_any(lookup_df, [spec.key]))
    stays_df = missing_to_null(enrich(tables["patient"], lookup_dfs, spec.key))
    require_columns(stays_df, [spec.mortality])
    return stays_df


def build_features(tables: Tables, spec: FeatureSpec = ICU_FEATURE_SPEC) -> DataFrame:
    """Build one record per stay with demographics, outcome, lab count and flags, and vital-sign statistics.

    Labs and vitals are each scanned once and aggregated to one row per stay before joining, which
    avoids join skew. Missing lab and vitals columns are tolerated: statistics for a missing measure
    are omitted, and labs that can't be processed produce a count of 0 and no flags.
    """
    stays_df = build_stay_records(tables, spec)
    labs_df = tables["labs"]
    vitals_df = tables["vitals"]
    state_dfs, features = [], []

    if {spec.key, spec.labs.column} <= set(labs_df.columns):
        state_dfs.append(spec.labs.states(labs_df, [spec.key]))
        features += spec.labs.feature_columns()
    else:
        log.warning(
            "Labs could not be processed: they need the columns %s and %s",
            spec.key,
            spec.labs.column,
        )
        features.append(lit(0).cast("bigint").alias(spec.labs.count_as))

    measures = (
        get_existing_columns(vitals_df, spec.vitals.measures)
        if spec.key in vitals_df.columns
        else []
    )
    if missing := [
        measure for measure in spec.vitals.measures if measure not in measures
    ]:
        log.warning("Vitals give no statistics for %s", ", ".join(missing))
    if measures:
        aggregator = replace(spec.vitals, measures=tuple(measures))
        state_dfs.append(aggregator.states(vitals_df, [spec.key]))
        features += aggregator.feature_columns()

    return enrich(stays_df, state_dfs, spec.key).select(
        *map(quoted, stays_df.columns), *features, spec.outcome_flag()
    )
