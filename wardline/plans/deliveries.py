"""Stored tables that are updated incrementally, one batch at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from wardline.operators.dedup import keep_first, keep_last
from wardline.operators.features import (
    ICU_FEATURE_SPEC,
    FeatureSpec,
    build_stay_records,
)
from wardline.operators.projection import missing_to_null
from wardline.operators.replies import is_valid_prediction, parse_responses
from wardline.operators.summaries import State
from wardline.schema import STAY_ID
from wardline.sources.scratch import interim_tables
from wardline.sources.stored import StoredTable
from wardline.sources.tables import Tables

_LAST_RECEIVED_STATE = State(maxima={"last_received_at": "timestamp_ntz"})
_OUTCOME_ORDER = "outcome_order"


class LiveFeatureTable:
    """An incrementally maintained feature table.

    Each stay's row stores sums and counts rather than means, so a batch can be merged without
    rereading earlier ones. The result matches a full build, provided that stays are inserted no later
    than their measurements: rows for unknown stays are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: FeatureSpec = ICU_FEATURE_SPEC,
        *,
        prune: bool = False
    ):
        self._table = StoredTable(spark, path, [spec.key], prune=prune)
        self._spec = spec
        self._state = spec.state + _LAST_RECEIVED_STATE

    def admit(self, tables: Tables) -> None:
        """Insert new stays from ``patient`` with an empty aggregation state.

        An existing stay's outcome is updated if it has none or ``tables`` contains an earlier outcome row.
        """
        key = self._spec.key
        order_col = self._spec.result_order
        results = tables["apache_result"].withColumn(_OUTCOME_ORDER, col(order_col))
        new_stays = self._table.missing(
            build_stay_records({**tables, "apache_result": results}, self._spec), [key]
        )
        upserts = new_stays.withColumns(
            {**self._state.blank(), "deliveries": lit(0).cast("bigint")}
        )
        if self._table.exists():
            outcomes = missing_to_null(
                keep_first(results, [key], [order_col]).drop(order_col)
            )
            existing = (
                self._table.read()
                .withColumnRenamed(_OUTCOME_ORDER, "_held")
                .drop(*outcomes.drop(key).columns)
            )
            updates = existing.join(outcomes, key).filter(
                isnull("_held") | (col(_OUTCOME_ORDER) < col("_held"))
            )
            upserts = upserts.unionByName(updates.drop("_held"))
        self._table.write(upserts)

    def merge_delivery(self, labs: DataFrame, vitals: DataFrame, batch_id: str) -> bool:
        """Merge a batch of measurements into the matching stays. Return False if ``batch_id`` was already applied."""
        return self.merge_states(self.row_states(labs, vitals), batch_id)

    def row_states(self, labs: DataFrame, vitals: DataFrame) -> DataFrame:
        """Convert each batch or streaming input row to a partial aggregation state for its stay."""
        return self._spec.row_states(
            labs, vitals, col("received_at").alias("last_received_at")
        )

    def merge_states(self, row_states: DataFrame, batch_id: str) -> bool:
        """Merge the output of ``row_states`` into the table. Return False if ``batch_id`` was already applied."""
        if self._table.has_applied(batch_id):
            return False
        key = self._spec.key
        # Materialize the delta so Spark knows its size and can broadcast a small one instead of shuffling the table.
        with interim_tables(row_states.sparkSession) as materialize:
            delta = materialize(self._state.merge(row_states, [key])).select(
                key, struct(*self._state.columns).alias("_added")
            )
            existing = self._table.read()
            updates = {
                **self._state.plus(col("_added")),
                "deliveries": col("deliveries") + 1,
            }
            return self._table.write(
                existing.join(delta, key).withColumns(updates).select(existing.columns),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the features with each stay's batch count (``deliveries``) and ``last_received_at``."""
        df = self._table.read()
        record_cols = df.drop(
            *self._state.columns, _OUTCOME_ORDER, "deliveries"
        ).columns
        return df.select(
            *record_cols,
            *self._spec.measured(),
            self._spec.outcome_flag(),
            "deliveries",
            "last_received_at"
        )

    def features(self) -> DataFrame:
        """Return only the columns that a full build produces."""
        return self.read().drop("deliveries", "last_received_at")


class CurrentPredictions:
    """The latest valid prediction for each stay and model.

    Merges are idempotent and order-independent, so response batches may be replayed or arrive out of order.
    """

    KEY = (STAY_ID, "model")

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, self.KEY)

    def merge_replies(self, responses: DataFrame, batch_id: str | None = None) -> bool:
        """Upsert valid predictions, keeping the latest response for each stay and model."""
        valid_predictions = parse_responses(
            responses.filter(isnotnull(STAY_ID))
        ).filter(is_valid_prediction())
        return self._table.merge(
            valid_predictions.select(*self.KEY, "reply_id", "replied_at", "predicted"),
            lambda df: keep_last(df, self.KEY, ["replied_at", "reply_id"]),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._table.read()
