"""Client wait-time metrics computed from the stream of status polls.

Spark's session windows and stream-stream outer joins require a watermark and drop late data.
These jobs must not drop any data, so they keep their state in tables and recompute only the requests
affected by each batch. The tables are partitioned by day, and a batch reads only the partitions
near its own rows, however far apart those rows are.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    time_diff,
)
from tarmac.functions.values import floor_div, is_not_null
from tarmac.operators.joins import join_lookup
from tarmac.operators.ordered import (
    OrderedGroups,
    before,
    greatest,
    aggregate_over_periods,
    total,
)
from tarmac.operators.requests import get_accepted_requests, decode_messages
from tarmac.sources.tables import MicroBatch, FolderTable, KeyedTable
from tarmac.streaming.runner import StreamConfig, TableJob, start
from tarmac.workspace import materialize

_SESSION_SCHEMA = "request_id string, first_poll timestamp, last_poll timestamp, poll_count bigint, wait_seconds double"
_MATCH_SCHEMA = (
    "message_id bigint, request_id string, poll_count bigint, wait_seconds double"
)
_EVENT_SCHEMA = "request_id string, micros bigint, message_id bigint, copies bigint"


class SessionTable:
    """Poll sessions. ``by_day`` stores a session in every day partition it spans, so it can be found from any of them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        keys = ["day", "request_id", "first_poll"]
        self.by_day = KeyedTable(
            spark, path, f"{_SESSION_SCHEMA}, day bigint", keys, period=F.col("day")
        )

    def read(self) -> DataFrame:
        return (
            self.by_day.read()
            .filter(
                F.col("day") == floor_div(F.unix_micros("first_poll"), MICROS_PER_DAY)
            )
            .drop("day")
        )


def start_poll_sessions(
    polls: DataFrame, path: str, config: StreamConfig, gap_seconds: int = 30
) -> TableJob:
    """Sessionize polls by request ID, with at most ``gap_seconds`` between consecutive polls in a session.

    A late poll may extend a stored session backwards or merge two sessions; superseded sessions are deleted.
    """
    table = SessionTable(polls.sparkSession, path)
    sessions = table.by_day
    gap_micros = gap_seconds * MICROS_PER_SECOND
    first_micros = F.unix_micros("first_poll")
    last_micros = F.unix_micros("last_poll")

    def update_sessions(new_polls: DataFrame, batch: MicroBatch) -> None:
        if sessions.holds(batch):
            return
        # Polls in the same gap-sized time bucket always share a session, so they can be pre-aggregated.
        bucketed_df = materialize(
            new_polls.groupBy(
                "request_id",
                floor_div(F.unix_micros("polled_at"), gap_micros).alias("cell"),
            )
            .agg(
                F.min("polled_at").alias("first_poll"),
                F.max("polled_at").alias("last_poll"),
                F.count("*").alias("poll_count"),
            )
            .drop("cell")
        )
        days = _collect_distinct_days(
            bucketed_df, first_micros - gap_micros, last_micros + gap_micros
        )
        stored_df = (
            sessions.read(days, bucketed_df.select("request_id").distinct())
            .select(*bucketed_df.columns)
            .distinct()
        )
        intervals = bucketed_df.withColumn("stored", F.lit(False)).unionByName(
            stored_df.withColumn("stored", F.lit(True))
        )
        intervals = _with_session_start(materialize(intervals), gap_micros)
        merged_df = (
            intervals.groupBy("request_id", F.col("session_start").alias("first_poll"))
            .agg(
                F.max("last_poll").alias("last_poll"),
                F.sum("poll_count").alias("poll_count"),
                F.bool_and("stored").alias("unchanged"),
            )
            .filter(~F.col("unchanged"))
            .withColumn(
                "wait_seconds", time_diff("first_poll", "last_poll", MICROS_PER_SECOND)
            )
        )
        superseded_df = intervals.filter(
            F.col("stored") & (F.col("first_poll") != F.col("session_start"))
        )
        changes = merged_df.unionByName(
            superseded_df.select("request_id", "first_poll", "last_poll"),
            allowMissingColumns=True,
        )
        changes = changes.withColumn(
            "day", F.explode(_epoch_day_range(first_micros, last_micros))
        )
        sessions.upsert(changes, batch, withdraw=F.col("poll_count").isNull())

    return TableJob(start(polls, update_sessions, config), table)


def _with_session_start(intervals: DataFrame, gap_micros: int) -> DataFrame:
    """Add ``session_start``, the first poll time of the session that each poll interval belongs to."""
    first_poll = F.col("first_poll")
    ordered_groups = OrderedGroups(intervals, ["request_id"], ["first_poll", "stored"])
    intervals = ordered_groups.scan(intervals, reached=before(greatest("last_poll")))
    is_within_gap = F.unix_micros(first_poll) - F.unix_micros("reached") <= gap_micros
    new_session_start = F.when(is_within_gap, None).otherwise(first_poll)
    intervals = ordered_groups.scan(
        intervals, opened=before(greatest(new_session_start))
    )
    return intervals.withColumn(
        "session_start", F.coalesce(new_session_start, "opened")
    )


def start_poll_matching(
    messages: DataFrame,
    polls: DataFrame,
    path: str,
    events_path: str,
    config: StreamConfig,
    window_minutes: int = 10,
) -> TableJob:
    """Maintain a table of each request's poll count and wait time within ``window_minutes`` of the request.

    Both streams run in one query and are appended to the event log at ``events_path``, so either side may
    arrive first and a restart resumes both together.
    """
    spark = messages.sparkSession
    window_micros = window_minutes * MICROS_PER_MINUTE
    micros = F.col("micros")
    matches = KeyedTable(spark, path, _MATCH_SCHEMA, ["message_id"])
    event_log = FolderTable(
        spark, events_path, _EVENT_SCHEMA, period=floor_div(micros, MICROS_PER_DAY)
    )
    requests = get_accepted_requests(decode_messages(messages)).filter(
        is_not_null("request_time")
    )
    events = requests.select(
        "request_id", F.unix_micros("request_time").alias("micros"), "message_id"
    ).union(polls.select("request_id", F.unix_micros("polled_at"), F.lit(None)))

    def update_matches(new_events: DataFrame, batch: MicroBatch) -> None:
        appended_df = event_log.append(
            new_events.groupBy(*new_events.columns).agg(F.count("*").alias("copies")),
            batch,
        )
        min_micros, max_micros = appended_df.agg(F.min(micros), F.max(micros)).first()
        if min_micros is None or matches.holds(batch):
            return
        days = _collect_distinct_days(
            appended_df, micros - window_micros, micros + window_micros
        )
        in_range_df = event_log.read(days).filter(
            micros.between(min_micros - window_micros, max_micros + window_micros)
        )
        affected_df = materialize(
            join_lookup(
                in_range_df,
                appended_df.select("request_id").distinct(),
                ["request_id"],
                "left_semi",
            )
        )
        has_all_polls = (micros <= max_micros) & F.forall(
            _epoch_day_range(micros, micros + window_micros), lambda day: day.isin(days)
        )
        poll_metrics = aggregate_over_periods(
            periods=affected_df.filter(is_not_null("message_id") & has_all_polls).drop(
                "copies"
            ),
            events=affected_df.filter(~is_not_null("message_id")),
            keys=["request_id"],
            period_end=micros + window_micros + 1,
            event_time=micros,
            length=window_micros + 1,
            poll_count=total("copies"),
            last_poll=greatest(micros),
        )
        matches.upsert(
            poll_metrics.withColumn(
                "wait_seconds", (F.col("last_poll") - micros) / MICROS_PER_SECOND
            ),
            batch,
        )

    return TableJob(start(events, update_matches, config), matches)


def _epoch_day_range(first_micros: Column, last_micros: Column) -> Column:
    return F.sequence(
        floor_div(first_micros, MICROS_PER_DAY), floor_div(last_micros, MICROS_PER_DAY)
    )


def _collect_distinct_days(
    df: DataFrame, first_micros: Column, last_micros: Column
) -> list[int]:
    """Collect the distinct epoch days that the rows' intervals span. The date range bounds the result size."""
    return [
        row[0]
        for row in df.select(F.explode(_epoch_day_range(first_micros, last_micros)))
        .distinct()
        .collect()
    ]
