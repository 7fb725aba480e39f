import pytest

import corpus_pipeline
from tests.llm.texts import edge_case_rows, random_text, table, with_conflicting_columns
from tests.support import lookup
from tillkeeper.llm import pieces
from tillkeeper.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from tillkeeper.llm.piece_model import PieceModel

# Synthetic benchmark item.
BENCHMARK_ITEM = random_text(100, 30)


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a corpus directory containing a single-item benchmark table."""
    table(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, corpus):
    banner = "this banner is on many pages\n"
    texts = {n: random_text(n, 80) for n in range(1, 7)}
    input_texts = {n: banner + texts[n] for n in (1, 2, 3)} | {
        4: texts[4],
        5: texts[4].upper(),
    }
    input_texts |= {6: f"{texts[6]} {BENCHMARK_ITEM}", 7: "12 34", 8: None}
    rows = [(doc_id, text, "en", "web", 0) for doc_id, text in input_texts.items()]
    table(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{corpus}/documents.parquet"
    )

    tokens_df = corpus_pipeline.run(spark, corpus)
    assert lookup(pieces.decode(tokens_df, PieceModel.load()), "doc_id", "text") == {
        1: texts[1],
        2: texts[2],
        3: banner + texts[3],
        4: texts[4],
    }


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("language_id", 4),
        ("line_dedup", 7),
        ("simhash_near_dedup", 4),
        ("benchmark_decontamination", 7),
        ("sentencepiece", 7),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus, name, survivors):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(doc_id, text, None, None, None) for doc_id, text in edge_case_rows()]
    for input_rows, expected_count in ((rows, survivors), ([], 0)):
        result_df = stage(
            spark,
            with_conflicting_columns(table(spark, SCHEMAS["documents"], input_rows)),
            corpus,
        )
        assert len(result_df.collect()) == expected_count
        assert name == "sentencepiece" or tuple(result_df.columns) == DOCUMENT_COLUMNS
