"""Table definitions and storage paths for a data lake."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.zones import zone_edition
from flagfall.schemas import (
    CHECK_RESULT_COLUMNS,
    FILE_COLUMNS,
    LINEAGE_COLUMNS,
    PICKUP_MONTH_KEYS,
    SERVICE_MONTH_KEYS,
    SERVICES,
    SOURCE_MONTH_KEYS,
    STAGE_RECORD_COLUMNS,
    to_ddl,
)
from flagfall.session import create_local_df, prepare
from flagfall.sources.files import HadoopFileSystem, normalize_root
from flagfall.sources.tables import EvolvingTable, JsonLog, Table

LAYERS = ("bronze", "silver", "gold", "quarantine", "ops")
# Built-in Spark formats that preserve column types and support partition overwrite.
FORMATS = ("parquet", "orc")


class Lake:
    """A data lake under ``root``. Per-service tables are exposed as mappings keyed by service.

    ``name`` identifies the lake in control records and equals its root unless the lake has been moved.
    ``formats`` sets the file format of layers that do not exist yet (default: Parquet). The choice is persisted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        formats: Mapping[str, str] | None = None,
    ):
        self.spark = prepare(spark)
        self.root = normalize_root(root)
        self.name = name or self.root
        self.files = HadoopFileSystem(spark, self.root)
        self.formats = self._settle_formats(formats or {})

        self.raw_zones = self.table("bronze/raw_zones")
        self.zones = self.table("silver/zones")
        self._zone_editions: dict[tuple[str, ...], str] = {}

        self.bronze = {
            service: EvolvingTable(
                spark, f"{self.root}/bronze/bronze_{service}", self.formats["bronze"]
            )
            for service in SERVICES
        }
        self.silver = self._per_service("silver/silver", *SOURCE_MONTH_KEYS)
        self.quality = self._per_service("ops/quality", "metric_year", "metric_month")
        self.fact = self._per_service("gold/trips", *SOURCE_MONTH_KEYS)
        self.daily = self._per_service("gold/daily", *PICKUP_MONTH_KEYS)
        self.hourly = self._per_service("gold/hourly", *PICKUP_MONTH_KEYS)
        self.coverage = self._per_service("ops/coverage")

        self.unified_fact = self.table("gold/trips", *SERVICE_MONTH_KEYS)
        self.unified_daily = self.table("gold/daily", *PICKUP_MONTH_KEYS)
        self.unified_hourly = self.table("gold/hourly", *PICKUP_MONTH_KEYS)
        self.quarantine = self.table("quarantine/quarantine", *SERVICE_MONTH_KEYS)

        self.stage_log = JsonLog(
            spark, f"{self.root}/ops/stage_log", STAGE_RECORD_COLUMNS
        )
        self.check_results = JsonLog(
            spark, f"{self.root}/ops/check_results", CHECK_RESULT_COLUMNS
        )
        self.source_audit = self.table("ops/source_audit")
        self.source_current = self.table("ops/source_current", "source_year")
        self.reprocess_queue = self.table("ops/reprocess_queue", "source_year")

    def table(self, relative_path: str, *partition_by: str) -> Table:
        layer = relative_path.partition("/")[0]
        return Table(
            self.spark,
            f"{self.root}/{relative_path}",
            partition_by,
            self.formats.get(layer, FORMATS[0]),
        )

    def zone_edition(self) -> str:
        """Return the fingerprint of the current zone dimension.

        The result is cached by file listing. Every write creates new file names, which invalidates the cache.
        """
        files = tuple(self.files.glob(f"{self.zones.partition_path(())}/part-*"))
        if files not in self._zone_editions:
            self._zone_editions[files] = zone_edition(self.zones.read())
        return self._zone_editions[files]

    def no_bronze(self, service: str) -> DataFrame:
        """Return an empty bronze DataFrame, used to initialize the tables of a service with no trips yet."""
        return create_local_df(
            self.spark, [], to_ddl(FILE_COLUMNS[service] | LINEAGE_COLUMNS)
        )

    def published_tables(self) -> dict[str, Table]:
        """Return the existing zone, trip and metrics tables, keyed by name."""
        per_service = (
            self.bronze,
            self.silver,
            self.quality,
            self.fact,
            self.daily,
            self.hourly,
        )
        tables = [
            self.zones,
            *(table for group in per_service for table in group.values()),
        ]
        tables += [
            self.unified_fact,
            self.unified_daily,
            self.unified_hourly,
            self.quarantine,
        ]
        return {table.name: table for table in tables if table.exists()}

    def register_views(self) -> None:
        """Register the current contents of each published table as a temporary view with the same name."""
        for name, table in self.published_tables().items():
            table.read().createOrReplaceTempView(name)

    def _settle_formats(self, requested: Mapping[str, str]) -> dict[str, str]:
        if not set(requested) <= set(LAYERS) or not set(requested.values()) <= set(
            FORMATS
        ):
            raise ValueError(
                f"each of {', '.join(LAYERS)} can be stored as {' or '.join(FORMATS)}"
            )
        formats = dict.fromkeys(LAYERS, FORMATS[0])
        for layer in LAYERS:
            marker_path = f"{self.root}/{layer}/_format"
            if layer in requested and not self.files.exists(f"{self.root}/{layer}"):
                self.files.create_text(marker_path, requested[layer])
            if self.files.exists(marker_path):
                formats[layer] = self.files.read_text(marker_path)
            if requested.get(layer, formats[layer]) != formats[layer]:
                raise ValueError(f"{layer} is already stored as {formats[layer]}")
        return formats

    def _per_service(self, path_prefix: str, *partition_by: str) -> dict[str, Table]:
        return {
            service: self.table(f"{path_prefix}_{service}", *partition_by)
            for service in SERVICES
        }
