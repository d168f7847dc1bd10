"""Jobs that profile the volume, columns and schemas of the source files."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.profiling import columns, distributions, drift, values, volume
from flagfall.schemas import SERVICE_MONTH_KEYS
from flagfall.sources.extracts import Extracts
from flagfall.sources.tables import Table
from flagfall.sources.workspace import Workspace


def volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five-part volume report and return its per-service overview."""
    report = volume.write_volume_report(
        Extracts(spark, folder).listed_history(), Workspace(spark, "volume").root
    )
    return report["overview"].read()


def records_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records in each monthly file, including empty files."""
    return volume.records_per_month(Extracts(spark, folder).listed_history())


def records_per_active_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean record count per active day for each monthly file."""
    return volume.records_per_active_day(Extracts(spark, folder).listed_history())


def volume_by_month_number(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize file record counts by calendar month across years to show seasonality."""
    return volume.volume_by_month_number(records_per_month(spark, folder))


def null_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of null values in each monthly file."""
    return volume.null_density(Extracts(spark, folder).listed_history())


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source column's data type, null rate and exact distinct count."""
    return columns.column_profile(Extracts(spark, folder).raw_by_service())


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each source column's monthly and overall distinct counts using sketches."""
    return columns.approx_column_profile(Extracts(spark, folder).raw_by_service())


def null_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Find which columns are null in the same rows, and in which months and boroughs."""
    extracts = Extracts(spark, folder)
    return columns.null_patterns(extracts.raw_by_service(), extracts.zones())


def daily_percentiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily percentiles of total amount, distance and duration."""
    return distributions.daily_percentiles(Extracts(spark, folder).trips())


def range_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report the range, exact percentiles and invalid values of the trip measures over the full history."""
    return distributions.range_distribution(Extracts(spark, folder).trips())


def approx_rolling_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly quantile summaries and estimate rolling three-month percentiles without rescanning trips."""
    summary_table = Table(spark, Workspace(spark, "summaries").root, SERVICE_MONTH_KEYS)
    summary_table.replace_partitions(
        distributions.monthly_quantile_summaries(Extracts(spark, folder).trips())
    )
    return distributions.rolling_percentiles(
        summary_table.read(), {"p50": 50, "p90": 90, "p95": 95}
    )


def column_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns appear in each lake's landed files and which months are missing them."""
    return drift.column_presence(_files(spark, folder))


def column_type_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each column's data type in each landed file, or null if the column is absent."""
    return drift.column_types(_files(spark, folder))


def type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find the columns whose type changes between monthly files."""
    return drift.type_drift(_files(spark, folder))


def schema_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Group the landed files by schema, to show which can be read together."""
    return drift.schema_signatures(_files(spark, folder))


def schema_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List column additions, removals and type changes between consecutive files, and flag breaking changes."""
    return drift.schema_change_log(_files(spark, folder))


def schema_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each landed file against its service's schema contract."""
    return drift.schema_contract_violations(_files(spark, folder))


def value_drift_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Check by month whether columns with type drift also show semantic drift in their values."""
    return values.value_drift(Extracts(spark, folder).present_editions())


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return drift.file_schemas(Extracts(spark, folder).table("source_observations"))
