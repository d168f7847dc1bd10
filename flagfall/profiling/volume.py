"""Volume and completeness metrics for each monthly file.

A dataset is one source month of one service that either has rows or appears in the file listing, so empty files
are still reported, with zero rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero
from flagfall.months import LABEL_PATTERN
from flagfall.operators.combine import union_all
from flagfall.schemas import SERVICES, SOURCE_COLUMNS, SOURCE_MONTH_KEYS, quoted
from flagfall.session import run_in_parallel, create_local_df
from flagfall.sources.publication import SourceFeed
from flagfall.sources.tables import Table

# Candidate names for the pickup timestamp column, in order of preference.
PICKUP_COLUMNS = ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime")


def records_per_month(feed: SourceFeed) -> DataFrame:
    """Return the row count of each dataset."""
    grouped = _group_by_dataset(feed, lambda df: [F.lit(True).alias("is_row")])
    return _with_dataset_label(grouped.agg(F.count("is_row").alias("total_records")))


def records_per_active_day(feed: SourceFeed) -> DataFrame:
    """Count each dataset's rows with a pickup date and its distinct pickup dates, and average the rows per date."""
    grouped = _group_by_dataset(
        feed, lambda df: [_pickup_time(df).try_cast("date").alias("day")]
    )
    row_count = F.count("day")
    active_days = F.count_distinct("day")
    return _with_dataset_label(
        grouped.agg(
            row_count.alias("total_records"),
            active_days.cast("int").alias("active_days"),
            coalesce_zero(F.try_divide(row_count, active_days)).alias(
                "avg_records_per_day"
            ),
        )
    )


def null_density(feed: SourceFeed) -> DataFrame:
    """Return the percentage of null cells in each dataset's source columns. Empty strings and zeros are not null."""

    def count_cells_and_nulls(df: DataFrame) -> list[Column]:
        null_flags = [
            f"int({quoted(name)} IS NULL)"
            for name in df.columns
            if name not in SOURCE_MONTH_KEYS
        ]
        return [
            F.lit(len(null_flags)).alias("cells"),
            F.expr(" + ".join(null_flags)).alias("nulls"),
        ]

    schema_width = F.coalesce(
        *(
            F.when(F.col("service") == name, len(SOURCE_COLUMNS[name]))
            for name in SERVICES
        )
    )
    cell_count = coalesce_zero(F.sum("cells"))
    null_count = coalesce_zero(F.sum("nulls"))
    density_df = _group_by_dataset(feed, count_cells_and_nulls).agg(
        F.count("cells").alias("rows_count"),
        F.coalesce(F.max("cells"), schema_width).alias("columns_count"),
        cell_count.alias("cells_count"),
        null_count.alias("null_cells"),
        cell_count.alias("total_cells"),
        coalesce_zero(F.try_divide(null_count * 100, cell_count)).alias("null_pct"),
    )
    return _with_dataset_label(density_df.filter(F.col("service").isin(*SERVICES)))


def volume_by_month_number(monthly_df: DataFrame) -> DataFrame:
    """Aggregate ``records_per_month`` counts by service and calendar month across years to show seasonality."""
    seasonality_df = monthly_df.groupBy("service", "month").agg(
        F.count("*").alias("datasets_count"),
        F.avg("total_records").alias("avg_records"),
        F.min("total_records").alias("min_records"),
        F.max("total_records").alias("max_records"),
    )
    return seasonality_df.orderBy("service", "month")


def volume_overview(density_df: DataFrame) -> DataFrame:
    """Summarize ``null_density`` output as one row per service, with zeros for services that have no datasets."""
    services_df = create_local_df(
        density_df.sparkSession, [(service,) for service in SERVICES], "service string"
    )
    return (
        union_all([density_df, services_df])
        .groupBy("service")
        .agg(
            F.count("dataset").cast("int").alias("datasets_count"),
            coalesce_zero(F.sum("rows_count")).alias("total_records"),
            coalesce_zero(F.avg("rows_count")).alias("avg_records_per_month"),
            coalesce_zero(F.min("rows_count")).alias("min_records_month"),
            coalesce_zero(F.max("rows_count")).alias("max_records_month"),
            coalesce_zero(F.avg("null_pct")).alias("avg_null_pct"),
        )
    )


def write_volume_report(feed: SourceFeed, output_dir: str) -> dict[str, Table]:
    """Write the five report tables to ``output_dir``. Only two of them scan the trip data."""

    def write_all(**parts: DataFrame) -> dict[str, Table]:
        writes = [
            partial(Table(spark, f"{output_dir}/{name}").replace, df)
            for name, df in parts.items()
        ]
        return dict(zip(parts, run_in_parallel(spark, writes), strict=True))

    density_df = null_density(feed)
    spark = density_df.sparkSession
    report = write_all(
        null_density=density_df, records_per_active_day=records_per_active_day(feed)
    )
    saved_df = report["null_density"].read()
    monthly_df = saved_df.select(
        "service",
        "dataset",
        "year",
        "month",
        F.col("rows_count").alias("total_records"),
    )
    return report | write_all(
        records_per_month=monthly_df,
        volume_by_month_number=volume_by_month_number(monthly_df),
        overview=volume_overview(saved_df),
    )


def _group_by_dataset(
    feed: SourceFeed, measures: Callable[[DataFrame], list[Column]]
) -> GroupedData:
    """Select the ``measures`` columns and group by dataset, adding a row of null measures for each listed file."""
    dfs = [
        df.select(F.lit(service).alias("service"), *SOURCE_MONTH_KEYS, *measures(df))
        for service, trip_dfs in feed.trips.items()
        for df in trip_dfs
    ]
    if feed.listing is not None:
        dfs.append(feed.listing.select("service", *SOURCE_MONTH_KEYS))
    return union_all(dfs).groupBy(
        "service",
        F.col("source_year").alias("year"),
        F.col("source_month").alias("month"),
    )


def _with_dataset_label(df: DataFrame) -> DataFrame:
    """Add the ``dataset`` label and sort by service and label. Fail the job if a label does not match YYYY-MM."""
    label = F.format_string("%04d-%02d", "year", "month")
    label_error = F.raise_error(
        F.concat(F.lit("dataset label is not YYYY-MM: "), label)
    )
    validated_label = F.when(label.rlike(LABEL_PATTERN), label).otherwise(label_error)
    return df.select(
        "service", validated_label.alias("dataset"), *df.columns[1:]
    ).orderBy("service", "dataset")


def _pickup_time(df: DataFrame) -> Column:
    column_names = {name.lower() for name in df.columns}
    for name in PICKUP_COLUMNS:
        if name in column_names:
            return F.col(name)
    raise ValueError(
        f"a dataset has none of the pickup columns {', '.join(PICKUP_COLUMNS)}"
    )
