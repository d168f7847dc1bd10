"""A copy of silver partitioned by pickup date, so single-day queries do not scan whole months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.evolution import union_with_schema_evolution
from flagfall.plans.lake import Lake
from flagfall.schemas import SERVICES, SOURCE_MONTH_KEYS
from flagfall.sources.tables import Table


def write_daily_layout(lake: Lake) -> Table:
    """Write the silver trips of all services partitioned by pickup date, with one partition for null dates.

    Rebalancing colocates each date's rows and splits only oversized partitions, which avoids
    both small files and skewed tasks. Rows retain their source month.
    """
    trips = union_with_schema_evolution(
        *(table.read() for table in lake.silver.values() if table.exists())
    )
    return lake.table("silver/trips_by_day", "pickup_date").replace(
        trips.hint("rebalance", "pickup_date")
    )


def summarize_daily_partitions(trips: DataFrame) -> DataFrame:
    """Return trip counts by service, the number of source months and the total amount for each pickup date."""
    row_counts = {
        f"{service}_rows": F.count_if(F.col("service_type") == service)
        for service in SERVICES
    }
    return (
        trips.groupBy("pickup_date", *SOURCE_MONTH_KEYS)
        .agg(
            *(count.alias(name) for name, count in row_counts.items()),
            F.sum("total_amount").alias("total_amount"),
        )
        .groupBy("pickup_date")
        .agg(
            *(F.sum(name).alias(name) for name in row_counts),
            F.count("*").cast("int").alias("source_months"),
            F.sum("total_amount").alias("total_amount_sum"),
        )
    )
