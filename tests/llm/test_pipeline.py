"""End-to-end pipeline tests on synthetic data, and empty-input tests for every job."""

import zlib
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flagfall.llm import queries
from flagfall.llm.__main__ import main
from flagfall.llm.tokenization import decode_texts, load_transducer
from flagfall.operators import combine
from flagfall.session import run_in_parallel
from flagfall.sources.workspace import Workspace
from tests.compare import collect_sorted_tuples
from tests.llm.texts import CLASHING_COLUMNS, EDGE_CASE_ROWS, prose

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(CLASHING_COLUMNS, pa.string()),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def write_corpus(folder, **tables: list[tuple]) -> str:
    """Write every corpus table as Parquet, filling missing trailing columns with nulls."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=False)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run the test with broadcast joins, then with the shuffle joins used for tables too large to broadcast."""
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    if request.param == "shuffled":
        monkeypatch.setattr(combine, "fits_broadcast", lambda *_: False)
        spark.conf.set(threshold_key, "-1")
    yield
    spark.conf.unset(threshold_key)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, either_join):
    item, footer = prose(9000, 30), prose(9001, 40)
    clean_rows = [(i, prose(i, 40)) for i in range(100, 160)]
    # "Snork" is a made-up insult. The toxic documents share a line with one clean document, which must keep it.
    toxic_rows = [
        (i, f"{prose(i, 40)} snork, snork\nshared with the rude") for i in range(10, 30)
    ]
    injected_rows = [
        (200, f"{prose(10, 40)}\nshared with the rude"),
        (201, prose(101, 39)),
        (202, f"{prose(202, 100)} {item}"),
    ]
    injected_rows += [(i, prose(300, 40)) for i in range(300, 312)]
    documents = [
        *((i, f"{text}\n{footer}") for i, text in clean_rows),
        *toxic_rows,
        *injected_rows,
        *EDGE_CASE_ROWS,
    ]
    labels = [*((i, 0) for i, _ in clean_rows), *((i, 1) for i, _ in toxic_rows[:15])]
    folder = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, item), (2, None)]
    )

    decoded = collect_sorted_tuples(
        decode_texts(corpus_pipeline.run(spark, folder), load_transducer(spark)),
        "doc_id",
        "text",
    )
    expected_edge_cases = {(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS} - {
        (-5, "one id")
    }
    first_occurrences = [(100, f"{prose(100, 40)}\n{footer}"), (300, prose(300, 40))]
    assert sorted(decoded, key=repr) == sorted(
        [*first_occurrences, *clean_rows[1:], injected_rows[0], *expected_edge_cases],
        key=repr,
    )


def test_deletes_intermediate_output_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    def list_stage_outputs() -> list[str]:
        return [path.name for path in tmp_path.glob("corpus-*/*")]

    def increment_doc_id(spark, docs, folder):
        snapshots.append(list_stage_outputs())
        return docs.withColumn("doc_id", docs["doc_id"] + 1)

    snapshots = []
    folder = write_corpus(tmp_path, documents=[(0, "text")])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, increment_doc_id) for name in ("first", "second", "third")],
    )
    monkeypatch.setattr(corpus_pipeline, "Workspace", partial(Workspace, parent=folder))

    assert collect_sorted_tuples(corpus_pipeline.run(spark, folder), "doc_id") == [(3,)]
    assert [*snapshots, list_stage_outputs()] == [[], ["first"], ["second"], ["third"]]
    assert (tmp_path / "documents.parquet").exists()


def test_line_dedup_recomputes_n_chars(spark, tmp_path):
    folder = write_corpus(
        tmp_path, documents=[(doc_id, f"é{doc_id}\nfooter", 9) for doc_id in range(10)]
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs, folder)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "n_chars") == [
        (0, 9),
        *((doc_id, 2) for doc_id in range(1, 10)),
    ]


def test_cli_writes_shard_manifest_with_sizes_and_checksums(spark, tmp_path):
    main(
        [
            "shard_manifest",
            write_corpus(tmp_path, documents=[(1, "é"), (2, None)]),
            str(tmp_path / "manifest"),
        ]
    )
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    expected = [(1, 3, zlib.crc32("é".encode()), "key"), (2, 1, 0, "key")]
    assert (
        collect_sorted_tuples(manifest, "doc_id", "size", "text_crc32", "law")
        == expected
    )


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    folder = write_corpus(tmp_path)
    jobs = [*queries.JOBS.values(), corpus_pipeline.run]
    results = run_in_parallel(
        spark, [partial(lambda job: job(spark, folder).collect(), job) for job in jobs]
    )
    assert results == [[]] * len(jobs)
