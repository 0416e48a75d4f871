"""Monthly delay totals per route, updated incrementally as history files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.delay_classes import is_very_late
from tarmac.functions.values import is_not_null
from tarmac.operators.history import decode_history
from tarmac.sources.tables import MicroBatch, FolderTable, KeyedTable
from tarmac.streaming.runner import StreamConfig, TableJob, start
from tarmac.workspace import cached

_KEY_COLUMNS = ("origin", "dest", "month_start")
_SUM_COLUMNS = ("flight_count", "arrived", "very_late", "total_arr_delay")
_TOTALS_SCHEMA = """origin string, dest string, month_start date, flight_count bigint, arrived bigint,
    very_late bigint, total_arr_delay double, mean_arr_delay double"""


def start_route_totals(
    lines: DataFrame, path: str, quarantine_path: str, config: StreamConfig
) -> TableJob:
    """Aggregate each batch of ``raw_line`` records into the totals per route and month.

    The output table also serves as the aggregation state, so one query can read each file once and write the
    quarantine too. The table is partitioned by month, and a batch reads only the partitions it affects.
    """
    spark = lines.sparkSession
    month = F.unix_date("month_start")
    totals = KeyedTable(spark, path, _TOTALS_SCHEMA, _KEY_COLUMNS, period=month)
    quarantine = FolderTable(spark, quarantine_path)
    records = decode_history(lines).select(
        "origin",
        "dest",
        F.trunc("flight_date", "month").alias("month_start"),
        "arr_delay",
        F.when(~F.col("well_formed"), F.col("raw_line")).alias("raw_line"),
    )

    def update_totals(new_records: DataFrame, batch: MicroBatch) -> None:
        if totals.holds(batch):
            return
        with cached(new_records):
            quarantine.append(
                new_records.select("raw_line").filter(is_not_null("raw_line")), batch
            )
            batch_totals = (
                new_records.filter(is_not_null(*_KEY_COLUMNS))
                .groupBy(*_KEY_COLUMNS)
                .agg(
                    F.count("*"),
                    F.count("arr_delay"),
                    F.count_if(is_very_late()),
                    F.sum("arr_delay"),
                )
                .toDF(*_KEY_COLUMNS, *_SUM_COLUMNS)
            )
            months = [row[0] for row in new_records.select(month).distinct().collect()]
            updated_totals = (
                batch_totals.unionByName(
                    totals.read(
                        months, matching=batch_totals.select(*_KEY_COLUMNS)
                    ).drop("mean_arr_delay")
                )
                .groupBy(*_KEY_COLUMNS)
                .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
                .withColumn(
                    "mean_arr_delay", F.try_divide("total_arr_delay", "arrived")
                )
            )
            totals.upsert(updated_totals, batch)

    return TableJob(start(records, update_totals, config), totals)
