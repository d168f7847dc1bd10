"""Reproducible stratified sampling that represents both rare and common groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.operators.combine import join_null_safe
from flagfall.session import checkpoint


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per stratum, adding ``stratum_rows`` and ``sample_weight``.

    Each row gets a pseudorandom arrival time from a hash of its values, and the earliest are selected, so
    row order and task retries do not affect the sample. Duplicate rows must still be sampled independently.
    They are first collapsed into one row with a count, and only their first ``sample_size`` arrival times are
    generated, as exponential order statistics: with c duplicates remaining, the next interarrival time is Exp(1) / c.

    ``df`` is scanned once and shuffled once for deduplication, so pass only the columns needed in the output.
    Stratum sizes come from the duplicate counts, and only each task's earliest arrivals are shuffled again.
    """
    duplicate_count = F.col("copies")

    def interarrival_time(draw_index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("fingerprint", draw_index), 11) + 0.5
        ) / 2**53
        return -F.log(uniform) / (duplicate_count - draw_index + 1)

    deduplicated = checkpoint(df.groupBy(*df.columns).agg(F.count("*").alias("copies")))
    arrivals = (
        deduplicated.withColumn(
            "fingerprint", F.xxhash64(F.lit(seed), F.to_json(F.struct(*df.columns)))
        )
        .withColumn(
            "draw",
            F.explode(
                F.sequence(F.lit(1), F.least(duplicate_count, F.lit(sample_size)))
            ),
        )
        .withColumn(
            "arrival",
            F.aggregate(
                F.sequence(F.lit(1), "draw"),
                F.lit(0.0),
                lambda acc, n: acc + interarrival_time(n),
            ),
        )
    )
    arrival_window = Window.partitionBy(*strata).orderBy("arrival", *df.columns)
    sampled = arrivals.withColumn("place", F.row_number().over(arrival_window)).filter(
        F.col("place") <= sample_size
    )
    stratum_sizes = deduplicated.groupBy(*strata).agg(
        F.sum(duplicate_count).alias("stratum_rows")
    )
    return join_null_safe(
        sampled.select(*df.columns), stratum_sizes, strata
    ).withColumn(
        "sample_weight",
        F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size)),
    )
