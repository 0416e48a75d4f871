"""Streaming metrics for the request topic.

Each job is a streaming aggregation whose updated rows are upserted into a table after every batch.
None uses a watermark, because late messages must always be counted. State grows with the number of hours,
airports and routes, not with the number of messages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import MICROS_PER_SECOND, time_diff, truncate_to_utc_hour
from tarmac.functions.delay_classes import VERY_LATE_CLASS
from tarmac.functions.values import is_not_null
from tarmac.ml.classifier import DelayClassifier
from tarmac.operators.requests import (
    ACCEPTED,
    MESSAGE_VERDICTS,
    get_accepted_requests,
    decode_messages,
)
from tarmac.sources.tables import MicroBatch, KeyedTable
from tarmac.streaming.runner import StreamConfig, TableJob, start_stateful


def start_topic_health(
    messages: DataFrame, path: str, progress: StreamConfig, late_seconds: int = 600
) -> TableJob:
    """Track message counts by validation status and the ingestion lag of accepted messages, per arrival hour."""
    verdict = F.col("verdict")
    lag_seconds = F.when(
        verdict == ACCEPTED, time_diff("request_time", "appended_at", MICROS_PER_SECOND)
    )
    health_metrics = (
        decode_messages(messages)
        .groupBy(truncate_to_utc_hour("appended_at").alias("hour_start"))
        .agg(
            F.count("*").alias("message_count"),
            *(F.count_if(verdict == name).alias(name) for name in MESSAGE_VERDICTS),
            F.count_if(lag_seconds > late_seconds).alias("late"),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
    )
    return _start_upsert_job(health_metrics, ["hour_start"], path, progress)


def start_hourly_counts(
    messages: DataFrame, model: DelayClassifier, path: str, progress: StreamConfig
) -> TableJob:
    """Track the request count and mean departure delay per request hour and predicted class."""
    counts = (
        _score_messages(messages, model, "request_time")
        .groupBy(truncate_to_utc_hour("request_time").alias("hour_start"), "prediction")
        .agg(
            F.count("*").alias("request_count"),
            F.avg("dep_delay").alias("mean_dep_delay"),
        )
    )
    return _start_upsert_job(counts, ["hour_start", "prediction"], path, progress)


def start_route_board(
    messages: DataFrame, model: DelayClassifier, path: str, progress: StreamConfig
) -> TableJob:
    """Track the request count and the latest request with its prediction, per carrier and route."""
    keys = ["carrier", "origin", "dest"]
    latest = F.max(
        F.struct("request_time", "message_id", "request_id", "dep_delay", "prediction")
    )
    latest_cols = (
        latest[name].alias(name)
        for name in ("request_id", "request_time", "dep_delay", "prediction")
    )
    scored_df = _score_messages(messages, model, "request_time", *keys)
    route_metrics = scored_df.groupBy(*keys).agg(
        F.count("*").alias("request_count"), *latest_cols
    )
    return _start_upsert_job(route_metrics, keys, path, progress)


def start_very_late_alerts(
    messages: DataFrame,
    model: DelayClassifier,
    path: str,
    progress: StreamConfig,
    window_hours: int = 6,
    min_requests: int = 2,
    min_share: float = 0.25,
) -> TableJob:
    """Alert on hourly sliding windows where an airport's very late predictions meet the count and share thresholds.

    An alert is deleted when further requests bring the share back below ``min_share``.
    """
    very_late_count = F.col("very_late")
    window_counts = (
        _score_messages(messages, model, "request_time", "origin")
        .groupBy(F.window("request_time", f"{window_hours} hours", "1 hour"), "origin")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.col("prediction") == VERY_LATE_CLASS).alias("very_late"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "origin",
            "request_count",
            "very_late",
        )
    )
    alerts_table = KeyedTable(
        messages.sparkSession, path, window_counts.schema, ["window_start", "origin"]
    )

    def update_alerts(batch_df: DataFrame, batch: MicroBatch) -> None:
        # The count never decreases, so a window below min_requests has no alert to delete.
        below_min_share = very_late_count < min_share * F.col("request_count")
        alerts_table.upsert(
            batch_df.filter(very_late_count >= min_requests),
            batch,
            withdraw=below_min_share,
        )

    return start_stateful(window_counts, alerts_table, update_alerts, progress)


def _score_messages(
    messages: DataFrame, model: DelayClassifier, *required_cols: str
) -> DataFrame:
    return model.score_requests(
        get_accepted_requests(decode_messages(messages)).filter(
            is_not_null(*required_cols)
        )
    )


def _start_upsert_job(
    metrics: DataFrame, keys: Sequence[str], path: str, progress: StreamConfig
) -> TableJob:
    table = KeyedTable(metrics.sparkSession, path, metrics.schema, keys)
    return start_stateful(metrics, table, table.upsert, progress)
