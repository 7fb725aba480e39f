"""Five-stage pipeline that cleans and tokenizes raw documents for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory. All but the
last return the five columns of the documents table and drop any extra columns, regardless of name.
Every stage processes text without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.llm import decontamination, language, lines, pieces, simhash
from tillkeeper.llm.corpus import DOCUMENT_COLUMNS, in_fold, read_corpus_table
from tillkeeper.llm.piece_model import PieceModel
from tillkeeper.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and drop documents scoring below `MIN_LANGUAGE_SCORE`.

    Text that is null, empty or has no letters is dropped. Duplicate rows and rows with a null
    `lang` or ID are scored like any other. A score equal to the threshold passes. If there are no
    `lang` labels to train on, every document containing a letter is kept.
    """
    model = language.train(docs.filter(~in_fold(2, 4)))
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    scored_df = language.identify(docs, model, DOCUMENT_COLUMNS)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that occur in three or more documents and recompute `n_chars`.

    Each such line is kept only in the document with the highest ID. No rows are dropped, even if
    all their lines are removed, and null text becomes an empty string. Duplicate rows count once
    toward a line's document frequency; rows with a null ID do not count.
    """
    deduped_df = lines.drop_duplicate_lines(
        docs, lines.build_index(docs), keep=DOCUMENT_COLUMNS
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash cluster, choosing the document with the lowest ID.

    All documents with no words, including those with null text, form a single cluster.
    """
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item or an excerpt of one.

    Rows with null or empty text are kept. Duplicate rows and rows with a null ID are checked
    independently.
    """
    benchmark_df = decontamination.split_items(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    flagged_df = decontamination.find_leaks(docs, benchmark_df, DOCUMENT_COLUMNS)
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ID, language and source with SentencePiece token IDs and a round-trip flag.

    Null or empty text produces no tokens. There is one output row per input row, including
    duplicates and rows with a null ID.
    """
    return pieces.encode(docs, PieceModel.load(), ["doc_id", "lang", "source"])


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
