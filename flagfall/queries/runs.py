"""Jobs that run multiple pipeline stages and report on the resulting tables.

Each job runs in a new lake. Data test failures are logged and stored but do not fail the job.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.analytics.weather import aggregate_daily_weather
from flagfall.functions.aggregates import coalesce_zero
from flagfall.functions.dates import in_months, source_ordinal
from flagfall.months import Month
from flagfall.operators.combine import full_outer_join_all, union_all
from flagfall.operators.editions import get_latest_revisions, collect_source_months
from flagfall.operators.silver import calendar_parts, conform, build_silver_trips
from flagfall.plans import incremental, reconcile, retention
from flagfall.plans.catch_up import import_control_records, catch_up
from flagfall.plans.gate import publish_passing_months
from flagfall.plans.ingestion import ingest, load_zones
from flagfall.plans.lake import Lake
from flagfall.plans.layout import summarize_daily_partitions, write_daily_layout
from flagfall.plans.recovery import InterruptedRun, RunInterrupted, resume
from flagfall.plans.refresh import refresh, run_month
from flagfall.plans.replay import load_edition, replay_revisions
from flagfall.plans.run import VERSION, RunContext, MonthsByService, create_scratch_run
from flagfall.plans.stages import roll_out, run_stages
from flagfall.plans.star import StarSchema
from flagfall.plans.versions import SilverVersion
from flagfall.quality.suite import DATA_TESTS, without_relationships
from flagfall.queries.control import END_MONTH, MAIN_LAKE, START_YEAR
from flagfall.schemas import SERVICE_MONTH_KEYS, SERVICES, SOURCE_MONTH_KEYS
from flagfall.session import checkpoint, run_in_parallel
from flagfall.sources.extracts import Extracts
from flagfall.sources.tables import Table
from flagfall.sources.workspace import Workspace

# The month used to validate a deployment, and the last year the backfill completes in silver before it is interrupted.
VALIDATION_MONTH = ("yellow", 2018, 1)
LAST_YEAR_BEFORE_STOP = 2018
# The month added by the manual backfill, and the number of recent months the rolling job loads in separate runs.
BACKFILL_MONTH = Month(2019, 3)
MONTHLY_RUNS = 2
# Republished yellow files drop the store-and-forward flag and add a cordon fee.
YELLOW_SILVER_V2 = SilverVersion(
    "yellow", 2, added={"cordon_fee": "double"}, dropped=("store_and_fwd_flag",)
)

_SERVICE_DAY = ("service_type", "pickup_date")


def single_month_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the validation month from landing to gold and report totals per table."""
    service, year, month = VALIDATION_MONTH
    feed = Extracts(spark, folder).first_editions([service])
    root = Workspace(spark, "lake").root
    settings = {
        "version": VERSION,
        "publication": feed,
        "unified": False,
        "blocking": False,
    }
    return reconcile.table_totals(
        run_month(spark, root, service, year, month, **settings)
    )


def manual_month_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill one missing month for both services into an existing lake and reconcile the unified tables by day."""
    feed = Extracts(spark, folder).first_editions()
    settings = {"version": VERSION, "blocking": False}
    available_months = feed.months()
    initial_months = [
        month for month in _all_months(available_months) if month != BACKFILL_MONTH
    ]
    lake = refresh(
        spark,
        Workspace(spark, "lake").root,
        feed,
        months=initial_months,
        offered=available_months,
        **settings,
    )
    totals_before = checkpoint(
        lake.unified_daily.read().select(
            *_SERVICE_DAY, F.col("trip_count").alias("trips_before")
        )
    )

    run_month(spark, lake.root, SERVICES, *BACKFILL_MONTH, publication=feed, **settings)
    totals_after = reconcile.unified_tally(
        lake,
        _SERVICE_DAY,
        trips={"fact_rows": F.count("*")},
        quarantine={"quarantine_rows": F.count("*")},
        daily={
            "daily_trip_count": F.sum("trip_count"),
            "total_amount_sum": F.sum("total_amount_sum"),
        },
        hourly={"hourly_rows": F.count("*"), "hourly_trip_count": F.sum("trip_count")},
    )
    return full_outer_join_all(_SERVICE_DAY, totals_before, totals_after).fillna(
        0, ["trips_before", "fact_rows", "quarantine_rows"]
    )


def rolling_gold_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest months incrementally, apply retention after each run, and reconcile the days retained in gold."""
    feed = Extracts(spark, folder).first_editions()
    workspace = Workspace(spark, "lake")
    available_months = feed.months()
    settings = {"version": VERSION, "blocking": False}
    months = _all_months(available_months)
    for batch in [
        months[:-MONTHLY_RUNS],
        *([month] for month in months[-MONTHLY_RUNS:]),
    ]:
        lake = refresh(
            spark,
            workspace.root,
            feed,
            months=batch,
            offered=available_months,
            **settings,
        )
        retention.apply_retention(lake, datetime.now(UTC), workspace.remove)

    daily_totals = reconcile.unified_tally(
        lake,
        _SERVICE_DAY,
        daily={
            name: F.sum(name)
            for name in ("trip_count", "valid_trip_count", "total_amount_sum")
        },
        hourly={"hourly_trip_count": F.sum("trip_count")},
        trips={"fact_rows": F.count("*")},
    )
    return daily_totals.filter(F.isnotnull("trip_count")).fillna(0, "fact_rows")


def silver_version_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill yellow silver v2 alongside the version that gold reads, and compare the two by month."""
    extracts = Extracts(spark, folder)
    run = create_scratch_run(spark, metrics=False)
    feed = replace(extracts.present_editions(), listing=None)
    months_by_service = feed.months(["yellow"])
    ingest(run, feed, months_by_service)
    run_stages(run, months_by_service)
    roll_out(run, YELLOW_SILVER_V2)

    versioned_trips = union_all(
        version.table(run.lake)
        .read()
        .withColumn("silver_version", F.lit(version.number))
        for version in (SilverVersion("yellow"), YELLOW_SILVER_V2)
    )
    sum_columns = (
        "passenger_count",
        "congestion_surcharge",
        "total_amount",
        "cordon_fee",
    )
    return versioned_trips.groupBy("silver_version", "dataset_month").agg(
        F.count("*").alias("row_count"),
        F.count_if("is_valid_trip").alias("valid_trip_count"),
        F.when(
            F.col("silver_version") != YELLOW_SILVER_V2.number,
            F.count("store_and_fwd_flag"),
        ).alias("flag_count"),
        *(F.sum(name).alias(f"{name}_sum") for name in sum_columns),
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole lake, and reconcile rows, trips and revenue across all its tables."""
    return reconcile.table_totals(_build_full_lake(spark, folder))


def data_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole lake, and report the failures of every declared data test."""
    return reconcile.latest_test_results(_build_full_lake(spark, folder))


def scheduled_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the main lake's new, outdated and republished months, and report gold trip totals for each."""
    extracts = Extracts(spark, folder)
    lake = Lake(spark, Workspace(spark, "lake").root, name=MAIN_LAKE)
    import_control_records(
        lake,
        *map(
            extracts.records,
            ("stage_states", "source_observations", "reprocess_requests"),
        ),
    )
    feed = extracts.present_editions()
    plan = catch_up(
        lake,
        feed,
        start_year=START_YEAR,
        end=END_MONTH,
        version=VERSION,
        blocking=False,
    )
    return reconcile.planned_month_totals(lake, plan)


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a backfill failure between a write and its stage log entry, resume, and report totals per stage."""
    extracts = Extracts(spark, folder)
    initial_run = create_scratch_run(spark, metrics=False)
    feed = extracts.first_editions()
    months = feed.months()
    early_months = {
        service: [
            month for month in months[service] if month.year <= LAST_YEAR_BEFORE_STOP
        ]
        for service in months
    }
    late_months = {
        service: [
            month for month in months[service] if month not in early_months[service]
        ]
        for service in months
    }

    load_tasks = [
        partial(
            load_edition,
            initial_run,
            service,
            extracts.raw_trips(service),
            months[service],
        )
        for service in months
    ]
    run_in_parallel(spark, [*load_tasks, partial(load_zones, initial_run, feed.zones)])
    run_stages(initial_run, early_months, ["silver"])
    with suppress(RunInterrupted):
        run_stages(InterruptedRun(**vars(initial_run)), late_months, ["silver"])

    lake = Lake(spark, initial_run.lake.root)
    layers = {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.fact}
    resume(
        RunContext(lake, VERSION, blocking=False, metrics=False, attempt=2),
        tuple(layers),
    )
    return (
        union_all(
            reconcile.month_totals(tables).withColumn("stage", F.lit(stage))
            for stage, tables in layers.items()
        )
        .join(reconcile.latest_records(lake), [*SERVICE_MONTH_KEYS, "stage"])
        .select(
            "service_type",
            "dataset_month",
            "stage",
            "attempt",
            "row_count",
            "total_amount_sum",
        )
    )


def republished_month_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load the yellow months, replay their revisions in order, and summarize silver by month."""
    extracts = Extracts(spark, folder)
    run = create_scratch_run(spark, suite=without_relationships(DATA_TESTS))
    original_trips = extracts.raw_trips("yellow")
    initial_run = replace(run, revision=1)
    months = collect_source_months(original_trips)
    load_edition(initial_run, "yellow", original_trips, months)
    run_stages(initial_run, {"yellow": months}, ["silver"])
    replay_revisions(
        run, "yellow", extracts.table("yellow_reissues"), stages=["silver"]
    )

    aggregations = {
        "valid_trip_count": F.count_if("is_valid_trip"),
        "first_pickup_ts": F.min("pickup_ts"),
        "last_pickup_ts": F.max("pickup_ts"),
    }
    return (
        reconcile.month_totals(run.lake.silver, **aggregations)
        .join(
            reconcile.latest_records(run.lake).filter(F.col("stage") == "silver"),
            list(SERVICE_MONTH_KEYS),
        )
        .select(
            "dataset_month",
            "revision",
            "row_count",
            "valid_trip_count",
            "total_amount_sum",
            "first_pickup_ts",
            "last_pickup_ts",
        )
    )


def bronze_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Load three schema versions of yellow files into one bronze table and report column completeness per month."""
    extracts = Extracts(spark, folder)
    run = create_scratch_run(spark)
    batches = [(df, collect_source_months(df)) for df in extracts.raw_history("yellow")]
    for raw_trips, months in [
        *batches,
        get_latest_revisions(extracts.table("yellow_reissues")),
    ]:
        load_edition(run, "yellow", raw_trips, months)
    return reconcile.column_fill(run.lake.bronze["yellow"])


def partition_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish to silver only the dataset-months that pass the blocking checks, and report results for all months."""
    extracts = Extracts(spark, folder)
    run = create_scratch_run(spark)
    check_results = publish_passing_months(
        run, _silver_views(extracts), extracts.zones()
    )
    published_counts = _rows_per_month(run.lake.silver, "published_rows")
    return (
        check_results.join(published_counts, list(SERVICE_MONTH_KEYS), "left")
        .withColumn("published_rows", coalesce_zero("published_rows"))
        .drop(*SOURCE_MONTH_KEYS)
    )


def incremental_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily yellow totals, then apply source revisions by recomputing only the affected dates."""
    extracts = Extracts(spark, folder)
    table = create_scratch_run(spark).lake.table("gold/daily_totals_yellow")
    trips = calendar_parts(conform(extracts.raw_trips("yellow"), "yellow"))

    def aggregate_daily(df: DataFrame, was_refreshed: bool) -> DataFrame:
        return incremental.daily_totals(df).withColumn(
            "was_refreshed", F.lit(was_refreshed)
        )

    table.replace(aggregate_daily(trips, was_refreshed=False))
    revised_trips, revised_months = get_latest_revisions(
        calendar_parts(conform(extracts.table("yellow_reissues"), "yellow"))
    )
    affected_dates = incremental.collect_affected_dates(
        trips.filter(in_months(revised_months)), revised_trips
    )
    current_trips = trips.filter(~in_months(revised_months)).unionByName(revised_trips)
    incremental.refresh_daily_aggregates(
        table,
        current_trips,
        affected_dates,
        partial(aggregate_daily, was_refreshed=True),
    )
    return table.read()


def retention_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold, apply retention as of a date after the landed files expire, and count retained rows."""
    extracts = Extracts(spark, folder)
    workspace = Workspace(spark, "lake")
    run = RunContext(
        Lake(spark, workspace.root), VERSION, blocking=False, metrics=False
    )
    feed = extracts.first_editions()
    months_by_service = feed.months()
    run_in_parallel(
        spark,
        [
            partial(ingest, run, feed, months_by_service),
            partial(_write_silver, extracts, run.lake),
        ],
    )
    run_stages(run, months_by_service, ["gold"])

    cutoff_month = retention.oldest_retained_month(run.lake)
    retention.apply_retention(
        run.lake,
        datetime.now(UTC)
        + retention.DEFAULT_RETENTION_POLICY.landing
        + timedelta(days=1),
        workspace.remove,
    )
    gold_counts = _rows_per_month(run.lake.fact, "gold_rows")
    return (
        reconcile.month_totals(run.lake.silver)
        .join(gold_counts, list(SERVICE_MONTH_KEYS), "left")
        .select(
            "service_type",
            "dataset_month",
            (source_ordinal() < F.lit(cutoff_month and cutoff_month.ordinal)).alias(
                "is_expired"
            ),
            F.col("row_count").alias("silver_rows"),
            coalesce_zero("gold_rows").alias("gold_rows"),
        )
    )


def silver_daily_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite month-partitioned silver into daily partitions and report counts per partition."""
    lake = create_scratch_run(spark).lake
    _write_silver(Extracts(spark, folder), lake)
    return summarize_daily_partitions(write_daily_layout(lake).read())


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema and summarize its fact table by day and borough, joining on surrogate keys."""
    extracts = Extracts(spark, folder)
    star_schema = StarSchema(create_scratch_run(spark).lake)
    weather = aggregate_daily_weather(extracts.table("weather_readings"))
    star_schema.build(
        extracts.trips(), extracts.zones(), weather, extracts.records("city_events")
    )
    return star_schema.daily_summary()


def _all_months(offered: MonthsByService) -> list[Month]:
    return sorted({month for months in offered.values() for month in months})


def _build_full_lake(spark: SparkSession, folder: str) -> Lake:
    feed = Extracts(spark, folder).first_editions()
    return refresh(
        spark, Workspace(spark, "lake").root, feed, version=VERSION, blocking=False
    )


def _rows_per_month(layer: dict[str, Table], name: str) -> DataFrame:
    return reconcile.month_totals(layer).select(
        *SERVICE_MONTH_KEYS, F.col("row_count").alias(name)
    )


def _silver_views(extracts: Extracts) -> dict[str, DataFrame]:
    return {
        service: build_silver_trips(extracts.bronze(service), service)
        for service in SERVICES
    }


def _write_silver(extracts: Extracts, lake: Lake) -> None:
    def write_table(service: str, df: DataFrame) -> None:
        lake.silver[service].replace(df.hint("rebalance", *SOURCE_MONTH_KEYS))

    run_in_parallel(
        lake.spark,
        [
            partial(write_table, service, df)
            for service, df in _silver_views(extracts).items()
        ],
    )
