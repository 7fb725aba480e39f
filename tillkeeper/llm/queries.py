"""Query entry points that take `(spark, data_dir)` and run an operator on a full corpus table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.llm import (
    decontamination,
    language,
    licenses,
    lines,
    pieces,
    quality,
    simhash,
    toxicity,
    warc,
)
from tillkeeper.llm.corpus import in_fold, read_corpus_table
from tillkeeper.llm.piece_model import PieceModel
from tillkeeper.llm.warc_reader import read_records
from tillkeeper.sources.scratch import materialize, create_scratch_folder


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% `held_out` from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = language.train(docs.filter(~F.col("held_out")))
    return language.identify(docs, model, ["doc_id", "held_out"])


def judge_quality(
    spark: SparkSession, data_dir: str, policy: int = quality.CURRENT_POLICY
) -> DataFrame:
    """Materialize quality metrics for all documents and evaluate them against `policy`."""
    metrics = materialize(
        quality.build_ledger(read_corpus_table(spark, data_dir, "documents"))
    )
    evaluated = quality.apply_policy(metrics, policy)
    base_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *base_cols, "base_failed", "kept"]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by disabling each rule of each policy."""
    return quality.compute_ablations(
        quality.build_ledger(read_corpus_table(spark, data_dir, "documents"))
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's SHA-256."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = lines.drop_duplicate_lines(docs, lines.build_index(docs))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    items = decontamination.split_items(read_corpus_table(spark, data_dir, "benchmark"))
    return decontamination.find_leaks(
        read_corpus_table(spark, data_dir, "documents"), items
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archives: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's metadata.

    `archives` is the output directory and must be new. It defaults to a temporary directory that
    is deleted when the application exits.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    manifest = warc.write_pages(pages, archives or create_scratch_folder(spark))
    return warc.extract_pages(read_records(manifest)).drop("payload")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with 20% `held_out` from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return toxicity.score(docs, toxicity.train(docs, labels), ["doc_id", "held_out"])


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive terms."""
    return licenses.scan(read_corpus_table(spark, data_dir, "documents"))


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pieces.encode(docs, PieceModel.load(model_file))
