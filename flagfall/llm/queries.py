"""Jobs that run the corpus operators on a folder of input tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm import (
    decontamination,
    html_templates,
    licenses,
    line_dedup,
    near_dedup,
    quality_rules,
    sharding,
    tokenization,
    toxicity,
)
from flagfall.sources.extracts import Extracts

# Abusive word frequency at which a toxic document is classified as severe.
SEVERE_THRESHOLD = 5
SHARD_TREE = sharding.ShardTree.regular(regions=2, racks=2, shards=4)
# Notices whose individual occurrences are counted and located in the license report.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents and report each document's line counts and cleaned text hash."""
    docs = Extracts(spark, folder).table("documents").select("doc_id", "text")
    cleaned = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return cleaned.select(
        "doc_id",
        "kept.n_lines",
        "kept.n_dropped",
        F.sha2("kept.text", 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base notice positions, detected licenses and restrictiveness ``score``."""

    def format_labels(findings: Column) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(F.flatten(findings["labels"]))), ","
        )

    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    return licenses.scan_licenses(Extracts(spark, folder).table("documents")).select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings["word"]).alias("first_word"),
        F.array_max(base_findings["word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(F.col("findings")).alias("labels"),
        F.col("restriction").alias("score"),
        "expression",
        "terms",
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group at a Jaccard threshold of 0.75, and whether it is kept."""
    return near_dedup.find_near_duplicate_groups(
        Extracts(spark, folder).table("documents")
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's size, checksum, shard (out of 16) and slot, plus its shard if a 17th were added.

    The ``law`` value ``key`` indicates that the shard depends only on the id. A null text is treated as zero bytes.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    entries = (
        Extracts(spark, folder)
        .table("documents")
        .select(
            "doc_id",
            (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
        )
    )
    return sharding.assign_shards(entries, SHARD_TREE).select(
        *entries.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        SHARD_TREE.grown().place(sharding.shard_key("doc_id")).alias("grown_shard"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether decoding round-trips to the original text."""
    return tokenization.encode_texts(
        Extracts(spark, folder).table("documents"), tokenization.load_transducer(spark)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, using templates inferred from all pages."""
    pages = Extracts(spark, folder).table("pages")
    extracted = html_templates.extract_main_text(
        pages, html_templates.infer_templates(pages)
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_classes")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, whether it fails the base rules, and the standard policy's result."""
    rule_results = quality_rules.evaluate_rules(
        Extracts(spark, folder).table("documents")
    )
    return quality_rules.apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
        "policy",
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many documents and words would be recovered by removing each rule from each quality policy."""
    return quality_rules.compute_rule_ablations(
        quality_rules.evaluate_rules(Extracts(spark, folder).table("documents"))
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's expected severity, from 0 (clean) to 2 (severe), and whether it is toxic."""
    return toxicity.score_toxicity(
        Extracts(spark, folder).table("documents"), train_toxicity_model(spark, folder)
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains leaked benchmark items, which ones, and the extent of the overlap."""
    docs = Extracts(spark, folder).table("documents")
    return decontamination.flag_contaminated(
        docs, decontamination.find_leaks(docs, load_benchmark_items(spark, folder))
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's binary labels, grading toxic documents as mild or severe."""
    tables = Extracts(spark, folder)
    grades = tables.table("labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.fit_toxicity(tables.table("documents"), grades, SEVERE_THRESHOLD)


def load_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's benchmark table and split its items into questions and answers."""
    return decontamination.split_question_answer(
        Extracts(spark, folder).table("benchmark")
    )


JOBS = {
    job.__name__: job
    for job in (
        repeated_line_report,
        license_report,
        near_duplicate_report,
        shard_manifest,
        encoded_documents,
        page_texts,
        quality_report,
        quality_rule_ablations,
        toxicity_report,
        contamination_report,
    )
}
