"""Find frequent keys by streaming sorted range partitions, without buffering all rows of a key in one task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.tasks import map_partitions
from flagfall.llm.words import concat_ranges
from flagfall.operators.combine import broadcast_if_small
from flagfall.sources.workspace import Workspace


@dataclass(frozen=True)
class KeyRuns:
    """Consecutive runs of equal keys. Run ``i`` is ``rows[starts[i] : starts[i] + sizes[i]]``.

    ``cut`` flags partial runs, whose key may have more rows elsewhere because the run touches a partition
    boundary or exceeded the buffer limit.
    """

    rows: pa.RecordBatch
    starts: np.ndarray
    sizes: np.ndarray
    cut: np.ndarray


def filter_frequent_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_rows: int,
    workspace: Workspace,
    distinct: bool = False,
) -> DataFrame:
    """Return rows whose key occurs at least ``min_rows`` times, adding the key's minimum ``order`` as ``first``.

    Rows are range-partitioned and sorted by key and ``order``, so a skewed key is spread across tasks in proportion
    to its row count. Each task streams its partition once and filters the keys fully contained in it. The few
    partial runs are aggregated afterwards from one row per run. Keys must be numeric and non-null.
    With ``distinct``, rows are deduplicated without an extra shuffle. The result reads from ``workspace``.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    sorted_df = (
        partitioned.distinct() if distinct else partitioned
    ).sortWithinPartitions(*keys, *order)
    first_type = df.select(*order).schema.simpleString()
    schema = f"{df.schema.toDDL()}, run_first {first_type}, run_rows long, leads_cut_run boolean"
    candidates = workspace.store(
        map_partitions(
            sorted_df, partial(_filter_partition_runs, keys, order, min_rows), schema
        )
    )
    partial_runs = candidates.filter("leads_cut_run").groupBy(*keys)
    totals = workspace.store(
        partial_runs.agg(
            F.sum("run_rows").alias("key_rows"), F.min("run_first").alias("key_first")
        )
    )
    return (
        candidates.join(broadcast_if_small(totals), list(keys), "left")
        .filter(F.coalesce("key_rows", "run_rows") >= min_rows)
        .select(*df.columns, F.coalesce("key_first", "run_first").alias("first"))
    )


def iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], hold: float
) -> Iterator[KeyRuns]:
    """Rebatch a partition sorted by numeric ``keys`` so that runs of up to ``hold`` rows are never split.

    Longer runs may span several batches, which bounds memory to one batch plus ``hold`` rows.
    """
    buffered, first_is_partial = None, True
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        key_columns = [rows[key].to_numpy() for key in keys]
        key_changed = np.logical_or.reduce(
            [column[1:] != column[:-1] for column in key_columns]
        )
        starts = np.flatnonzero(np.concatenate([[True], key_changed]))
        sizes = np.diff(starts, append=len(rows))
        is_partial = np.zeros(len(starts), bool)
        is_partial[0] = first_is_partial
        if sizes[-1] > hold:
            is_partial[-1] = True
            buffered, first_is_partial = None, True
            yield KeyRuns(rows, starts, sizes, is_partial)
        else:
            buffered = rows.slice(starts[-1])
            first_is_partial = bool(is_partial[-1])
            yield KeyRuns(
                rows.slice(0, starts[-1]), starts[:-1], sizes[:-1], is_partial[:-1]
            )
    if buffered is not None:
        yield KeyRuns(
            buffered, np.array([0]), np.array([len(buffered)]), np.array([True])
        )


def _filter_partition_runs(
    keys: Sequence[str],
    order: Sequence[str],
    min_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Yield runs that are partial or reach ``min_rows``, adding the run's size and first occurrence to each row."""
    for runs in iter_sorted_runs(batches, keys, hold=min_rows):
        keep_mask = runs.cut | (runs.sizes >= min_rows)
        starts = runs.starts[keep_mask]
        sizes = runs.sizes[keep_mask]
        row_indices = concat_ranges(starts, sizes)
        run_starts = np.repeat(starts, sizes)
        run_first = runs.rows.select(list(order)).take(run_starts).to_struct_array()
        is_partial_run_start = (row_indices == run_starts) & np.repeat(
            runs.cut[keep_mask], sizes
        )
        yield *runs.rows.take(row_indices).columns, run_first, np.repeat(
            sizes, sizes
        ), is_partial_run_start
