"""Month labels for reports. Trips are grouped on numeric and date keys, and labels are added after aggregation."""

from pyspark.sql import DataFrame

from flagfall.functions.dates import dataset_month, trip_month


def label_source_month(df: DataFrame) -> DataFrame:
    """Replace ``source_year`` and ``source_month`` with the ``dataset_month`` label."""
    return df.select(
        *(dataset_month() if name == "source_year" else name for name in df.columns)
    ).drop("source_month")


def label_pickup_month(df: DataFrame) -> DataFrame:
    """Replace ``month_start`` with the ``trip_month`` label."""
    return df.select(
        *(trip_month() if name == "month_start" else name for name in df.columns)
    )
