"""Streaming jobs that compute features, predictions and error metrics for incoming scoring pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.metrics import BUCKETS
from starcast.operators.boosting import TreeSettings
from starcast.operators.evaluation import counted, with_errors
from starcast.operators.features import Lookups, attach_features, cast_pairs
from starcast.operators.keyed import semi_join_with_pushdown
from starcast.operators.model import QUICK, RatingModel
from starcast.operators.reports import build_summary_report
from starcast.plans.models import saved_model
from starcast.schemas import FEATURES, LINE, LINE_KEY, PREDICTION
from starcast.sources.store import Store, StoredTable, StoreVersion
from starcast.sources.tables import Tables
from starcast.streaming.sink import read_once, start_store_sink

PAIR_FEATURES = StoredTable("features", LINE | FEATURES)
PREDICTIONS = StoredTable("predictions", LINE | PREDICTION)
_PARTIAL_MATCH_SCHEMA = LINE | {"rating": "double", "prediction": "double"}
UNMATCHED_LINES = StoredTable(
    "waiting_lines",
    _PARTIAL_MATCH_SCHEMA | {"n_halves": "int"},
    LINE_KEY,
    live="n_halves = 1",
)
ERROR_REPORT = StoredTable(
    "error_report",
    {
        "bucket": "int",
        "n_rows": "bigint",
        "squared_error": "double",
        "overall_rmse": "double",
    },
    ("bucket",),
)


def start_pair_features(
    pairs_df: DataFrame, lookups: Lookups, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append pair features. Each micro-batch is joined as a batch job, so Spark can split skewed business keys."""

    def write_batch(version: StoreVersion, batch: DataFrame) -> None:
        version.append(
            PAIR_FEATURES,
            attach_features(cast_pairs(batch), lookups.narrowed_to(batch)),
        )

    return start_store_sink(store, pairs_df, write_batch, interval)


def start_scoring(
    pairs_df: DataFrame,
    lookups: Lookups,
    model: RatingModel,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each batch's predictions. Any ``rating`` column in the input is dropped before scoring."""

    def write_batch(version: StoreVersion, batch: DataFrame) -> None:
        version.append(
            PREDICTIONS,
            model.predict(attach_features(batch, lookups.narrowed_to(batch))),
        )

    return start_store_sink(store, pairs_df.drop("rating"), write_batch, interval)


def start_error_report(
    labels_df: DataFrame,
    predictions_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the error report by matching labels to predictions on ``line_no``, regardless of arrival order or delay.

    A stream-stream join without a watermark would have unbounded state. Instead, a line is retained only
    until its match arrives, then aggregated into the running totals of the five error buckets. Each batch
    looks up and upserts only its own lines, leaving the other unmatched lines untouched.
    """

    def write_batch(version: StoreVersion, batch: DataFrame) -> None:
        agg_exprs = [
            F.count("*").alias("n_halves"),
            *[F.max(name).alias(name) for name in ("rating", "prediction")],
        ]
        with read_once(batch):
            pending_df = semi_join_with_pushdown(
                version.read(UNMATCHED_LINES), batch, LINE_KEY
            ).select(*_PARTIAL_MATCH_SCHEMA)
            merged_df = version.upsert(
                UNMATCHED_LINES,
                batch.union(pending_df).groupBy("line_no").agg(*agg_exprs),
            )
        version.replace(
            ERROR_REPORT,
            _update_error_report(
                version.read(ERROR_REPORT), counted(with_errors(merged_df))
            ),
        )

    combined_df = (
        cast_pairs(labels_df)
        .unionByName(predictions_df, allowMissingColumns=True)
        .select(*_PARTIAL_MATCH_SCHEMA)
    )
    return start_store_sink(store, combined_df, write_batch, interval)


def stream_pair_features(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming scoring pairs with features from lookup tables that are materialized once up front."""
    tables = Tables(spark, tables_dir)
    store = Store.at(spark, output_dir, "feature-stream")
    lookups = Lookups.derive(tables, with_reviews=True).materialized()
    start_pair_features(tables.stream("score_pairs"), lookups, store).awaitTermination()
    return store.read(PAIR_FEATURES)


def stream_score_pairs(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = QUICK,
) -> DataFrame:
    """Score pairs as they arrive. The model is saved first, so a resumed stream loads the same model."""
    tables = Tables(spark, tables_dir)
    store = Store.at(spark, output_dir, "model")
    model_artifact = saved_model(store, tables, settings)
    lookups = model_artifact.recipe.lookups(tables).materialized()
    start_scoring(
        tables.stream("score_pairs"), lookups, model_artifact.model, store
    ).awaitTermination()
    return store.read(PREDICTIONS)


def stream_error_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the error distribution and RMSE from separate label and prediction streams."""
    tables = Tables(spark, tables_dir)
    store = Store.at(spark, output_dir, "error-stream")
    start_error_report(
        tables.stream("score_pairs"), tables.stream("outside_scores"), store
    ).awaitTermination()
    return _aggregate_error_report(store.read(ERROR_REPORT)).drop("squared_error")


def _update_error_report(report_df: DataFrame, new_errors_df: DataFrame) -> DataFrame:
    increments_df = new_errors_df.selectExpr(
        "bucket", "1 AS n_rows", "abs_error * abs_error AS squared_error"
    )
    return _aggregate_error_report(
        increments_df.unionByName(report_df, allowMissingColumns=True)
    )


def _aggregate_error_report(totals_df: DataFrame) -> DataFrame:
    report_rows = [
        {
            "bucket": bucket,
            "n_rows": F.expr(
                f"coalesce(sum(n_rows) FILTER (WHERE bucket = {bucket}), 0)"
            ),
            "squared_error": F.expr(
                f"sum(squared_error) FILTER (WHERE bucket = {bucket})"
            ),
            "overall_rmse": F.expr("sqrt(try_divide(sum(squared_error), sum(n_rows)))"),
        }
        for bucket in BUCKETS
    ]
    return build_summary_report(totals_df, report_rows)
