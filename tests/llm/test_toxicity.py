import math

import numpy as np
import pytest

from tests.llm.texts import documents, edge_case_rows, random_text, table
from tests.support import lookup, collect_tuples
from tillkeeper.llm import queries, toxicity
from tillkeeper.llm.corpus import read_corpus_table

LABELS_SCHEMA = "doc_id long, toxic int"


def make_comment(seed, is_toxic):
    """Build a synthetic comment whose toxicity depends only on the word order of one skip-gram."""
    first, last = ("you", "turnip") if is_toxic else ("turnip", "you")
    return f"{random_text(seed, 20)} x{seed} {first} y{seed} {last} z{seed}"


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [*((n, make_comment(n, n % 2)) for n in range(100, 300)), *edge_case_rows()],
    )
    labels = [(n, n % 2) for n in range(100, 300)]
    labels += [(100, 0), (None, 1), (-1, 0), (0, None), (7, 5)]
    return toxicity.train(docs, table(spark, LABELS_SCHEMA, labels))


def test_ftrl_matches_published_update_rule():
    examples = [[0, 1], [0, 2], [0]]
    labels = [1, 0, 1]
    feature_values = [1.0, 2.0, 0.1]
    z, n = [0.0] * 3, [0.0] * 3

    def compute_weight(i):
        if abs(z[i]) <= 0.3:
            return 0.0
        return -(z[i] - math.copysign(0.3, z[i])) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    rng = np.random.default_rng(0)
    for row in np.concatenate([rng.permutation(3) for _ in range(4)]):
        probability = 1 / (
            1
            + math.exp(
                -sum(compute_weight(i) * feature_values[i] for i in examples[row])
            )
        )
        for i in examples[row]:
            gradient = (probability - labels[row]) * feature_values[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2

    fitted_weights = toxicity.FtrlConfig(0.5, 1, 0.3, 0.1, 4).fit(
        examples, labels, np.array(feature_values)
    )
    assert list(fitted_weights) == pytest.approx(
        [compute_weight(0), compute_weight(1), 0]
    )


def test_skip_grams_are_learned_and_detected_at_end_of_long_text(spark, model):
    texts = [
        make_comment(1, True),
        make_comment(2, False),
        "hm " * 200_000 + make_comment(3, True).upper(),
    ]
    scored_df = toxicity.score(documents(spark, enumerate(texts)), model)
    assert lookup(scored_df, "doc_id", "predicted") == {0: 1, 1: 0, 2: 1}
    assert len(model.weights) < 20


def test_handles_edge_case_rows(spark, model):
    actual = collect_tuples(toxicity.score(documents(spark, edge_case_rows()), model))
    assert [row[0] for row in actual] == [doc_id for doc_id, _ in edge_case_rows()]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    assert actual[0][1:] == actual[1][1:] == actual[2][1:]
    assert toxicity.score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(n, 0) for n in range(3)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, labels):
    docs = documents(spark, [(n, make_comment(n, True)) for n in range(3)])
    scored_df = toxicity.score(
        docs, toxicity.train(docs, table(spark, LABELS_SCHEMA, labels))
    )
    assert collect_tuples(scored_df, "predicted") == [(0,)] * 3


def test_recall_and_false_positive_rate_on_held_out_documents(spark, medium_dir):
    scored_df = queries.score_toxicity(spark, medium_dir).filter("held_out")
    labelled_df = scored_df.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    y_true, y_pred = np.array(collect_tuples(labelled_df, "toxic", "predicted")).T
    assert y_pred[y_true == 1].mean() > 0.85
    assert y_pred[y_true == 0].mean() < 0.01
