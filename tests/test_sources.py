"""Test table storage, the landing area, the zone file and workspaces."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flagfall.months import Month
from flagfall.plans.lake import Lake
from flagfall.plans.run import RunContext
from flagfall.plans.stages import load_bronze
from flagfall.schemas import SOURCE_MONTH_KEYS
from flagfall.session import create_local_df, shared_folder
from flagfall.sources import landing
from flagfall.sources.extracts import Extracts
from flagfall.sources.files import normalize_root
from flagfall.sources.mirror import read_mirror
from flagfall.sources.tables import EvolvingTable, JsonLog, Table
from flagfall.sources.workspace import Workspace
from tests.compare import data_files, collect_sorted_tuples
from tests.rows import NOON, make_trip

JANUARY, FEBRUARY, MARCH = (Month(2018, number) for number in (1, 2, 3))


def monthly(spark, rows: list[tuple], value_schema: str = "value int"):
    return create_local_df(
        spark,
        [(*month, *values) for month, *values in rows],
        f"source_year int, source_month int, {value_schema}",
    )


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_replace_partitions_leaves_other_months_untouched(spark, tmp_path):
    table = Table(spark, str(tmp_path), SOURCE_MONTH_KEYS)
    table.replace_partitions(monthly(spark, [(JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)]))
    january_files = data_files(table.partition_path(JANUARY))

    table.replace_partitions(
        monthly(spark, [(FEBRUARY, 20), (FEBRUARY, 20)]), expected=[FEBRUARY, MARCH]
    )

    assert collect_sorted_tuples(table.read()) == [
        (*JANUARY, 1),
        (*FEBRUARY, 20),
        (*FEBRUARY, 20),
    ]
    assert data_files(table.partition_path(JANUARY)) == january_files


@pytest.mark.parametrize(
    ("write", "keys"),
    [(Table.replace, []), (Table.append, []), (Table.replace_partitions, ["half"])],
)
def test_task_retry_does_not_duplicate_rows(spark, tmp_path, write, keys):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    table = write(
        Table(spark, str(tmp_path / "table"), keys),
        df.selectExpr("id", "id div 50 AS half"),
    )
    assert collect_sorted_tuples(table.read(), "id") == [(i,) for i in range(100)]


@pytest.mark.parametrize("keys", [(), SOURCE_MONTH_KEYS])
def test_replace_is_atomic(spark, tmp_path, keys):
    table = Table(spark, str(tmp_path), keys).replace(
        monthly(spark, [(JANUARY, 1), (FEBRUARY, 2)])
    )
    failing_df = spark.range(4).selectExpr(
        "2018 source_year", "1 source_month", "if(id < 3, '', raise_error('no')) value"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [(*JANUARY, 1), (*FEBRUARY, 2)]

    assert collect_sorted_tuples(
        table.replace(monthly(spark, [(MARCH, "x")], "value string")).read()
    ) == [(*MARCH, "x")]
    assert table.replace(monthly(spark, [])).read().isEmpty()


def test_table_allows_added_and_dropped_columns_but_rejects_type_changes(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), SOURCE_MONTH_KEYS).replace_partitions(
        monthly(spark, [(JANUARY, 1)])
    )
    table.replace_partitions(monthly(spark, [(FEBRUARY, "x")], "added string"))

    with pytest.raises(TypeError, match="value"):
        table.replace_partitions(monthly(spark, [(MARCH, 0.5)], "value double"))
    assert collect_sorted_tuples(table.read()) == [
        (*JANUARY, 1, None),
        (*FEBRUARY, None, "x"),
    ]


def test_empty_table_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SOURCE_MONTH_KEYS)
    with pytest.raises(FileNotFoundError):
        table.read()

    stored_df = table.replace(monthly(spark, [])).read()
    assert (stored_df.columns, stored_df.count()) == ([*SOURCE_MONTH_KEYS, "value"], 0)


def test_evolving_table_merges_schemas_across_months(spark, tmp_path):
    table = EvolvingTable(spark, str(tmp_path))
    table.replace_partitions(
        monthly(spark, [(JANUARY, 1, "N")], "seats bigint, flag string")
    )
    table.replace_partitions(monthly(spark, [(FEBRUARY, 1.5)], "SEATS double"))
    assert collect_sorted_tuples(table.read()) == [
        (*JANUARY, 1.0, "N"),
        (*FEBRUARY, 1.5, None),
    ]

    table.replace_partitions(monthly(spark, [(JANUARY, "")], "seats string"))
    assert collect_sorted_tuples(table.read()) == [
        (*JANUARY, "", None),
        (*FEBRUARY, "1.5", None),
    ]


def test_upsert_keeps_latest_row_regardless_of_arrival_order(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["source_year"])
    for rows in (
        [(JANUARY, 5), (Month(2017, 1), 1)],
        [(JANUARY, 4), (FEBRUARY, 1)],
        [(FEBRUARY, 2)],
        [(FEBRUARY, 2)],
        [],
    ):
        table.upsert(monthly(spark, rows), SOURCE_MONTH_KEYS, ["value"])
    assert collect_sorted_tuples(table.read()) == [
        (2017, 1, 1),
        (*JANUARY, 5),
        (*FEBRUARY, 2),
    ]


def test_json_log_preserves_microseconds_and_reads_missing_fields_as_null(
    spark, tmp_path
):
    ts = datetime(2020, 1, 1, 0, 0, 0, 123_456)
    log = JsonLog(
        spark, str(tmp_path / "log"), {"at": "timestamp", "version": "string"}
    )
    assert log.read().isEmpty()

    log.append(create_local_df(spark, [(ts, "")], "at timestamp, version string"))
    log.record(
        [
            {"at": ts.replace(tzinfo=UTC)},
            {"at": NOON.replace(tzinfo=UTC), "version": "é"},
        ]
    )
    assert collect_sorted_tuples(log.read()) == [(NOON, "é"), (ts, None), (ts, "")]


def test_landing_preserves_per_month_types_and_is_idempotent(
    spark, make_folder, tmp_path
):
    root = str(tmp_path)
    tables = {
        "yellow_archive": [make_trip(passenger_count=2)],
        "yellow_trips": [make_trip(month=FEBRUARY, passenger_count=1.5)] * 2,
    }
    history = Extracts(spark, make_folder(**tables)).raw_history("yellow")
    for _ in range(2):
        landing.land_months(spark, root, "yellow", history, [JANUARY, FEBRUARY, MARCH])

    assert (
        tmp_path / "landing/yellow/year=2018/month=03/yellow_tripdata_2018-03.parquet"
    ).exists()
    assert [path.name for path in (tmp_path / "landing").iterdir()] == ["yellow"]
    assert (
        dict(landing.scan_month(spark, root, "yellow", *JANUARY).dtypes)[
            "passenger_count"
        ]
        == "bigint"
    )
    assert collect_sorted_tuples(
        landing.scan_month_range(spark, root, "yellow", (2017, 2019)),
        "dataset",
        "passenger_count",
    ) == [
        ("2018-01", 2.0),
        ("2018-02", 1.5),
        ("2018-02", 1.5),
    ]
    assert landing.scan_month_range(
        spark, root, "yellow", (2018, 2018), [3, 4]
    ).isEmpty()
    assert landing.scan_month_range(spark, root, "green", (2018, 2018)).isEmpty()


def test_month_with_mixed_schema_part_files_preserves_all_columns(spark, tmp_path):
    direct_lake = Lake(spark, str(tmp_path / "direct"))
    download_path = tmp_path / "my downloads" / "yellow_tripdata_2018-01.parquet"
    for folder in (
        download_path,
        Path(landing.landing_path(direct_lake.root, "yellow", JANUARY)),
    ):
        folder.mkdir(parents=True)
        pq.write_table(pa.table({"passenger_count": [1]}), folder / "a.parquet")
        pq.write_table(
            pa.table({"passenger_count": [1.5], "airport_fee": [1.25]}),
            folder / "b.parquet",
        )
    feed = read_mirror(spark, str(download_path.parent))
    landing.land_months(
        spark, str(tmp_path), "yellow", feed.trips["yellow"], [JANUARY], is_split=True
    )
    load_bronze(RunContext(direct_lake, "v1"), "yellow", [JANUARY])

    scans = [
        landing.scan_month(spark, root, "yellow", *JANUARY)
        for root in (str(tmp_path), direct_lake.root)
    ]
    for df in (*scans, direct_lake.bronze["yellow"].read()):
        assert collect_sorted_tuples(df, "passenger_count", "airport_fee") == [
            (1.0, None),
            (1.5, 1.25),
        ]


@pytest.mark.parametrize("name", ["vendorid", "Year", "month"])
def test_landing_scan_preserves_columns_and_adds_source_month_for_files_and_folders(
    spark, tmp_path, name
):
    root = str(tmp_path / "site=a b")
    january_path, february_path = (
        Path(landing.landing_path(root, "green", month))
        for month in (JANUARY, FEBRUARY)
    )
    for value, file in ((7, january_path), (8, february_path / "part.parquet")):
        file.parent.mkdir(parents=True)
        pq.write_table(pa.table({name: [value]}), file)

    (scan,) = landing.scan_landed(spark, root, "green", [JANUARY, FEBRUARY])
    assert scan.rows.dtypes == [
        (name, "bigint"),
        ("source_year", "int"),
        ("source_month", "int"),
    ]
    assert collect_sorted_tuples(scan.rows) == [(7, *JANUARY), (8, *FEBRUARY)]


def test_landing_one_month_does_not_read_other_source_files(spark, tmp_path):
    files = [
        tmp_path / f"green_tripdata_{month.label}.parquet"
        for month in (JANUARY, FEBRUARY)
    ]
    for file in files:
        pq.write_table(pa.table({"VendorID": [1]}), file)
    feed = read_mirror(spark, str(tmp_path))
    # Corrupt the January file so that any attempt to read it fails.
    files[0].write_bytes(b"x" * files[0].stat().st_size)

    landing.land_months(
        spark,
        str(tmp_path / "lake"),
        "green",
        feed.trips["green"],
        [FEBRUARY],
        is_split=True,
    )
    assert collect_sorted_tuples(
        landing.landed_row_counts(spark, str(tmp_path / "lake"))
    ) == [("green", *FEBRUARY, 1)]


@pytest.mark.parametrize(
    ("service", "years", "months"),
    [
        ("pedicab", (2018, 2018), [1]),
        ("yellow", (2019, 2018), [1]),
        ("yellow", (2018, 2018), []),
        ("green", (2018, 2018), [13]),
    ],
)
def test_scan_month_range_rejects_invalid_arguments(
    spark, tmp_path, service, years, months
):
    with pytest.raises(ValueError):
        landing.scan_month_range(spark, str(tmp_path), service, years, months)


def test_workspace_removes_only_its_own_files(spark, tmp_path):
    workspace = Workspace(spark, "test", parent=str(tmp_path))
    child_dir = Path(workspace.make_folder(workspace.path("inside")))
    sibling_dir = Path(workspace.make_folder(f"{workspace.root}-2"))

    for path in (tmp_path, sibling_dir, child_dir / "../.."):
        with pytest.raises(ValueError, match="not made by this run"):
            workspace.remove(str(path))
    workspace.remove(f"file:{child_dir}")
    assert (child_dir.exists(), sibling_dir.exists()) == (False, True)


def test_workspace_root_is_under_shared_folder(spark):
    assert Workspace(spark, "test").root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_falls_back_to_env_var_or_warehouse_in_local_mode(monkeypatch):
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/warehouse"}
    )
    monkeypatch.setenv("FLAGFALL_LOCAL_FOLDER", "/scratch")
    assert shared_folder(session) == "/scratch"
    monkeypatch.delenv("FLAGFALL_LOCAL_FOLDER")
    assert shared_folder(session) == "file:/warehouse/flagfall"


def test_roots_are_normalized():
    assert normalize_root(" s3://bucket.invalid/lake/ ") == "s3a://bucket.invalid/lake"
    with pytest.raises(ValueError):
        normalize_root("/")


def test_input_partition_size_is_bounded_at_low_parallelism(spark, tmp_path):
    hash_columns = (F.xxhash64("id", F.lit(name)).alias(name) for name in "abc")
    table = Table(spark, str(tmp_path)).replace(
        spark.range(1_600_000, numPartitions=8).select(*hash_columns)
    )
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        counts = count_rows_per_partition(table.read())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sum(counts) == 1_600_000 and max(counts) <= 800_000


def test_month_written_by_single_task_is_read_in_parallel(spark, tmp_path):
    df = spark.range(480_000, numPartitions=1).selectExpr(
        "2018 source_year", "1 source_month", "xxhash64(id) value"
    )
    counts = count_rows_per_partition(
        Table(spark, str(tmp_path), SOURCE_MONTH_KEYS).replace_partitions(df).read()
    )
    assert sum(counts) == 480_000 and len(counts) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_lineage_and_zone_name_columns_omit_parquet_statistics_and_filter_correctly(
    spark, tmp_path
):
    columns = ("source_file", "pu_zone_name", "season_name")
    df = spark.range(9, numPartitions=1).selectExpr(
        *(f"string(nullif(id % 3, 0)) AS {name}" for name in columns)
    )
    table = Table(spark, str(tmp_path)).replace(df)

    (row_group,) = (
        pq.read_metadata(file).row_group(0) for file in data_files(table.path)
    )
    assert [row_group.column(i).is_stats_set for i in range(len(columns))] == [
        False,
        False,
        True,
    ]
    filters = (
        "source_file IS NULL",
        "source_file IS NOT NULL",
        "pu_zone_name = '2'",
        "pu_zone_name > '2'",
    )
    assert [table.read().filter(condition).count() for condition in filters] == [
        3,
        6,
        3,
        0,
    ]
