"""Move responses for past flights to a monthly archive to keep the response store small."""

import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import to_utc_date
from tarmac.schemas import TABLE_SCHEMAS
from tarmac.sources.stores import ParquetResponseStore
from tarmac.sources.tables import KeyedTable
from tarmac.workspace import cached


def open_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Open the response archive, partitioned by ``archive_month`` as a yyyyMM integer such as 202409."""
    year_month = 100 * F.year("archive_month") + F.month("archive_month")
    schema = f"{TABLE_SCHEMAS['stored_responses']}, archive_month date"
    return KeyedTable(
        spark, path, schema, ["archive_month", "request_id"], period=year_month
    )


def archive_responses(
    spark: SparkSession, store_path: str, archive_path: str, cutoff: datetime.datetime
) -> tuple[ParquetResponseStore, KeyedTable]:
    """Archive responses whose flight date is before ``cutoff``. A naive cutoff is interpreted as UTC.

    Rows are upserted into the archive before being deleted from the store. A failure between the two steps
    therefore loses no data, and the next run completes the move without creating duplicates.
    """
    store = ParquetResponseStore(spark, store_path)
    archive = open_archive(spark, archive_path)
    cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=datetime.UTC)
    with cached(store.table.read().filter(F.col("flight_date") < cutoff)) as expired_df:
        if not expired_df.isEmpty():
            archive.upsert(
                expired_df.withColumn(
                    "archive_month", F.trunc(to_utc_date("flight_date"), "month")
                )
            )
            store.table.upsert(expired_df, withdraw=True)
    return store, archive
