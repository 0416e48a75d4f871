"""Console output helpers for jobs."""

from pyspark.sql import DataFrame


def show(title: str, df: DataFrame, num_rows: int = 20) -> None:
    print(title)
    df.show(num_rows, truncate=60)
