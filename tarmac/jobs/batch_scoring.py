"""Batch scoring of daily forms and stored responses, bypassing the request topic."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import to_utc_date, to_utc_midnight
from tarmac.ml.classifier import DelayClassifier
from tarmac.ml.features import request_features
from tarmac.ml.linear import LinearModel
from tarmac.operators.requests import enrich_forms, get_rejected_forms
from tarmac.sources.stores import ParquetResponseStore
from tarmac.sources.tables import DatePartitionedTable, FolderTable
from tarmac.workspace import materialize_table


def score_daily_requests(
    forms: DataFrame,
    distances: DataFrame,
    model: DelayClassifier,
    path: str,
    iso_date: str | None = None,
) -> DataFrame:
    """Store and score the forms received on one UTC day, or on all days, and return the stored results.

    The ``requests``, ``quarantine`` and ``results`` tables under ``path`` are partitioned by ``request_day``.
    Rerunning a day overwrites only that day's partition.
    """
    day = datetime.date.fromisoformat(iso_date) if iso_date else None
    if day:
        received_at = F.col("received_at")
        start = F.lit(day)
        forms = forms.filter(
            (received_at >= to_utc_midnight(start))
            & (received_at < to_utc_midnight(F.date_add(start, 1)))
        )
    forms = forms.withColumn("request_day", to_utc_date("received_at"))

    def overwrite_partitions(name: str, df: DataFrame) -> DataFrame:
        return DatePartitionedTable(
            df.sparkSession, f"{path}/{name}", df.schema, "request_day"
        ).replace_day(df, day)

    overwrite_partitions("quarantine", get_rejected_forms(forms))
    requests = overwrite_partitions("requests", enrich_forms(forms, distances))
    results = model.score_requests(requests).select(
        "form_id",
        "request_day",
        F.col("received_at").alias("request_time"),
        "carrier",
        "flight_date",
        "origin",
        "dest",
        "distance",
        "dep_delay",
        "prediction",
        model.classes.label("prediction").alias("delay_label"),
    )
    return overwrite_partitions("results", results)


def predict_delay_minutes(
    forms: DataFrame, distances: DataFrame, model_path: str, quarantine_path: str
) -> DataFrame:
    """Add ``predicted_delay`` in minutes using the saved regression model. Forms with invalid dates are quarantined."""
    spark = forms.sparkSession
    FolderTable(spark, quarantine_path, forms.schema).replace(get_rejected_forms(forms))
    model = LinearModel.load(spark, model_path)
    return model.predict(
        enrich_forms(forms, distances), request_features(), "predicted_delay"
    )


def rescore_store(store: ParquetResponseStore, model: DelayClassifier) -> DataFrame:
    """Rescore all stored responses and upsert only those whose predicted class changed.

    Returns all responses with the new ``prediction``, the ``old_prediction`` and a ``changed`` flag.
    """
    rescored_df = materialize_table(
        model.score_requests(
            store.table.read().withColumn(
                "old_prediction", F.col("prediction").cast("int")
            )
        )
    ).withColumn("changed", ~F.col("prediction").eqNullSafe(F.col("old_prediction")))
    store.table.upsert(rescored_df.filter("changed"))
    return rescored_df
