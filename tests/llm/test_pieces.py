import os
import random
import struct
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import documents, edge_case_rows, random_text, table
from tests.support import lookup, collect_tuples, written_plans
from tillkeeper.llm import pieces, queries
from tillkeeper.llm.corpus import read_corpus_table
from tillkeeper.llm.piece_model import DEFAULT_MODEL, PieceModel


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(content):
    return PieceModel(content)


def build_unigram_model(scores):
    """Build a serialized unigram model that trims and collapses spaces and has no byte fallback."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        score_and_type = b"\x15" + struct.pack("<f", score) + bytes([24, piece_type])
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    entries = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    return (
        b"".join(entries)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


def assert_matches_sentencepiece(spark, content, rows):
    reference = SentencePieceProcessor(model_proto=content)
    actual = collect_tuples(pieces.encode(documents(spark, rows), PieceModel(content)))
    expected = [
        (doc_id, reference.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(ids), *rest) for doc_id, ids, *rest in actual
    ) == Counter(
        (doc_id, tuple(ids), len(ids), reference.decode(ids) == text)
        for doc_id, ids, text in expected
    )


def test_min_cost_path_matches_bpe_encoding(spark, content, model):
    rng = random.Random(5)
    vocabulary = model.pieces["piece"].to_pylist()
    texts = ["".join(rng.choices(vocabulary, k=6)) for _ in range(500)]
    texts += ["".join(rng.choices("aa  ..--=\n\té𝄞語", k=30)) for _ in range(200)]
    texts += [f"x{char * count}y" for char in " a=*" for count in range(40)]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (1, "<s> <0x41> <unk> \N{LOWER ONE EIGHTH BLOCK}"),
    ]
    assert_matches_sentencepiece(spark, content, rows)


def test_min_cost_path_matches_unigram_encoding(spark):
    rng = random.Random(6)
    vocabulary = "▁ a b c ab bc abc ▁a ▁ab ca cab ▁b".split()
    content = build_unigram_model({piece: -rng.uniform(1, 9) for piece in vocabulary})
    texts = [
        "".join(rng.choices(["a", "b", "c", "ab", " ", "é"], k=n % 25))
        for n in range(200)
    ]
    assert_matches_sentencepiece(spark, content, [*enumerate(texts), (None, None)])


def test_very_long_words_match_sentencepiece_and_round_trip(spark, content, model):
    texts = {
        1: "an" * 100_000,
        2: " " * 3000,
        3: "",
        4: "x" + "-" * 1000,
        5: "é" + "the" * 999,
    }
    encoded_df = pieces.encode(documents(spark, texts.items()), model)
    reference = SentencePieceProcessor(model_proto=content)
    assert lookup(encoded_df, "doc_id", "token_ids") == {
        n: reference.encode(texts[n]) for n in texts
    }
    assert lookup(pieces.decode(encoded_df, model), "doc_id", "text") == texts


def test_decode_handles_null_special_and_invalid_token_ids(spark, content, model):
    reference = SentencePieceProcessor(model_proto=content)
    word_id = reference["▁the"]
    sequences = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None, -1, 10**12],
        [word_id, reference["<0xC3>"]],
    ]
    tokens_df = table(spark, "doc_id long, token_ids array<long>", enumerate(sequences))
    decoded_df = pieces.decode(tokens_df, model)
    assert collect_tuples(decoded_df, "text") == [
        ("",),
        ("",),
        ("the the",),
        ("the" + " ⁇ " * 3,),
        ("the�",),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_input_and_null_text(spark, model, rows):
    assert collect_tuples(pieces.encode(documents(spark, rows), model)) == [
        (1, [], 0, True)
    ] * len(rows)


def test_encode_uses_per_region_lexicons_and_shuffles_only_words(
    spark, model, tmp_path
):
    rows = [(n, random_text(n, 30)) for n in range(40)]
    documents(spark, rows).repartition(6).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    with written_plans() as plans:
        encoded_df = pieces.encode(
            docs, model, ["doc_id", "region"], region_bytes=10_000
        )
    (lattice_plan,) = plans[spark]
    assert lattice_plan.count(") Exchange") == 1
    assert collect_tuples(encoded_df, "region", "round_trip") == [
        ("clash", True)
    ] * len(rows)


def test_encodes_all_rows_when_partition_spans_multiple_blocks(spark, content, model):
    texts = {n: random_text(n, 50) + " " for n in range(20)}
    n_repeats = pieces.BLOCK_BYTES * 3 // 2 // sum(map(len, texts.values()))
    docs = (
        documents(spark, texts.items())
        .withColumn("text", F.repeat("text", n_repeats))
        .coalesce(1)
    )
    reference = SentencePieceProcessor(model_proto=content)
    assert lookup(pieces.encode(docs, model), "doc_id", "n_tokens", "round_trip") == {
        n: (len(reference.encode(text.strip())) * n_repeats + 1, True)
        for n, text in texts.items()
    }


def test_query_matches_sentencepiece(spark, content, tiny_dir):
    reference = SentencePieceProcessor(model_proto=content)
    texts = lookup(read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text")
    actual = lookup(
        queries.tokenize_documents(spark, tiny_dir), "doc_id", "token_ids", "round_trip"
    )
    assert actual == {
        doc_id: (reference.encode(text), True) for doc_id, text in texts.items()
    }
