import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import lookup, collect_tuples
from tillkeeper.llm import language, queries
from tillkeeper.llm.corpus import balanced_sample, read_corpus_table

# Synthetic languages. Languages in the same family differ by one syllable.
SYLLABLES = {
    "es": "la de ra mo ción",
    "pt": "la de ra mo ção",
    "it": "la de ra mo zione",
    "da": "sk en ig ul øj",
    "sv": "sk en ig ul ök",
    "xx": "жи ла до",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(n, 60 + n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(12)
    ]
    rows += [(None, "es"), ("", "es"), ("unlabelled", None), rows[0]]
    return language.train(with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows)))


def test_distinguishes_languages_within_a_family(spark, model):
    expected_families = [("da", "sv"), ("es", "it", "pt"), ("xx",)]
    assert [family.languages for family in model.families] == expected_families
    assert [len(family.pair_weights) for family in model.families] == [1, 3, 0]
    unseen_texts = [
        random_text(99, 40, syllables).upper() for syllables in SYLLABLES.values()
    ]
    predictions_df = language.identify(documents(spark, enumerate(unseen_texts)), model)
    assert lookup(predictions_df, "doc_id", "lang_pred") == dict(enumerate(SYLLABLES))


def test_prediction_uses_full_text(spark, model):
    text = (
        random_text(1, 3000, SYLLABLES["da"])
        + " "
        + random_text(2, 30_000, SYLLABLES["it"])
    )
    assert collect_tuples(
        language.identify(documents(spark, [(1, text)]), model), "lang_pred"
    ) == [("it",)]


def test_handles_edge_case_rows(spark, model):
    rows = [*edge_case_rows(), (8, "12 + ½ €"), (9, "a"), (10, "語")]
    actual = collect_tuples(language.identify(documents(spark, rows), model))
    for (doc_id, text), (actual_id, lang, score) in zip(rows, actual, strict=True):
        assert actual_id == doc_id
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert language.identify(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("hej", "sv")], ("sv", 1))]
)
def test_trains_on_zero_or_one_language(spark, rows, expected):
    trained_model = language.train(table(spark, LABELLED_SCHEMA, rows))
    assert collect_tuples(
        language.identify(documents(spark, [(1, "hello")]), trained_model)
    ) == [(1, *expected)]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 20 THEN -1 ELSE id % 2 END AS kind"
    )
    sample = collect_tuples(balanced_sample(df, "kind", "id", 300))
    class_counts = [sum(kind == label for kind, _ in sample) for label in (-1, 0, 1)]
    assert len(sample) <= 300 and class_counts[0] >= 18 and min(class_counts[1:]) > 110
    assert (
        collect_tuples(balanced_sample(df.repartition(3), "kind", "id", 300)) == sample
    )


def test_accuracy_on_held_out_documents(spark, small_dir):
    predictions_df = queries.identify_languages(spark, small_dir)
    held_out_df = predictions_df.join(
        read_corpus_table(spark, small_dir, "documents"), "doc_id"
    ).filter("held_out")
    n_total, n_correct = held_out_df.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()
    assert n_total > 200 and n_correct >= 0.99 * n_total
