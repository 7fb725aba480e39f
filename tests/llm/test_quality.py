import random
import re
from collections import Counter

import pytest

from tests.llm.texts import documents, edge_case_rows, random_text, table
from tests.support import assert_matches_sql, lookup, physical_plan, collect_tuples
from tillkeeper.llm import quality, queries
from tillkeeper.llm.queries_sql import BASE_QUALITY_MEASURES

BASE_METRICS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def naive_metrics(text):
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        pos + n
        for pos, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_naive_implementation(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "𝄞#\t",
        "\r\n",
        " ",
        "\n",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    rows += [*edge_case_rows(), (1, "x " * 8), (2, "x " * 9), (3, "x y z " * 30_000)]
    metrics_df = quality.build_ledger(documents(spark, rows))
    expected = [(doc_id, *naive_metrics(text or "")) for doc_id, text in rows]
    assert collect_tuples(metrics_df, "doc_id", *BASE_METRICS) == expected


def test_each_rule_sets_its_own_failure_bit(spark):
    lines = [random_text(n, 12) for n in range(10)]
    valid_text = "\n".join(lines)
    # Each text deliberately violates exactly one rule.
    invalid_texts = {
        "too_few_words": random_text(0, 19),
        "repeated_windows": f"{valid_text} {' '.join(lines[:3])}",
        "many_symbols": valid_text.replace(" ", "# ", 13),
        "duplicate_lines": "\n".join(
            f"kalo{n}\nthis line comes again" for n in range(9)
        ),
        "odd_word_length": " ".join(word * 4 for word in valid_text.split()),
        "few_letters": valid_text.replace(" ", "12345 "),
        "shouting": valid_text.upper(),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": valid_text.replace("\n", "...\r\n", 2).replace(
            lines[9], lines[9] + "…\nlo…"
        ),
    }
    texts = [
        *invalid_texts.values(),
        None,
        valid_text,
        random_text(0, 20),
        valid_text.replace(" ", "# ", 12),
    ]
    metrics_df = quality.build_ledger(documents(spark, enumerate(texts)))
    assert list(invalid_texts) == list(quality.RULES)
    assert [bits for (bits,) in collect_tuples(metrics_df, "failure_bits")] == [
        *(1 << bit for bit in range(len(invalid_texts))),
        *(1, 0, 0, 0),
    ]


def test_policies_and_ablations_need_only_precomputed_metrics(spark):
    symbols_mask = quality.rule_mask(["many_symbols"])
    uppercase_mask = quality.rule_mask(["shouting"])
    failure_masks = [
        0,
        1,
        symbols_mask,
        symbols_mask,
        symbols_mask | uppercase_mask,
        uppercase_mask | 2,
    ]
    metrics_df = table(
        spark, "n_words long, failure_bits long", enumerate(failure_masks)
    )
    passing_rows = {
        v: collect_tuples(quality.apply_policy(metrics_df, v).filter("kept"), "n_words")
        for v in (1, 3)
    }
    assert passing_rows == {1: [(0,), (2,), (3,), (4,)], 3: [(0,)]}
    with pytest.raises(ValueError, match="unknown policy"):
        quality.apply_policy(metrics_df, 9)

    ablations_df = (
        quality.compute_ablations(metrics_df)
        .filter("policy_version = 3")
        .drop("policy_version")
    )
    actual = lookup(ablations_df, *ablations_df.columns)
    assert actual["many_symbols"] == (1, 3, 2, 5, 0)
    assert actual["repeated_windows"] == (1, 1, 0, 0, uppercase_mask)
    assert actual["bullet_lines"] == (1, 0, 0, 0, None)


def test_empty_input_produces_empty_output(spark):
    metrics_df = quality.build_ledger(documents(spark, []))
    assert (
        quality.apply_policy(metrics_df).isEmpty()
        and quality.compute_ablations(metrics_df).isEmpty()
    )


def test_filtered_plan_has_no_udfs_shuffles_or_recomputed_metrics(spark, tiny_dir):
    metrics_df = quality.build_ledger(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    )
    plan = physical_plan(quality.apply_policy(metrics_df).filter("kept"))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("regexp_extract_all") == physical_plan(metrics_df).count(
        "regexp_extract_all"
    )


def test_query_matches_reference_sql(spark, tiny_dir):
    result_df = queries.judge_quality(spark, tiny_dir)
    assert_matches_sql(
        result_df.select(result_df.columns[:7]), BASE_QUALITY_MEASURES, tiny_dir
    )
    assert result_df.filter("kept AND base_failed").isEmpty()
    ablations_df = queries.quality_rule_ablations(spark, tiny_dir).filter(
        "policy_version = 3"
    )
    assert set(collect_tuples(ablations_df, "n_kept")) == {
        (result_df.filter("kept").count(),)
    }
