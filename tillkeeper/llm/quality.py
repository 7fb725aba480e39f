"""Rule-based quality filtering using precomputed metrics and failure bitmasks.

The ledger table stores each document's metrics and one failure bit per rule. A policy is a mask
over those bits, so applying a new policy or running a rule ablation never rescans the text.
Only built-in Spark functions are used.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.llm.expressions import once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8

# Failure condition for each rule. A rule's position determines its bit, so only append new rules.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * n_chars",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}

# Rules enforced by each policy version. Published versions must not be modified.
BASE_RULES = ("too_few_words", "repeated_windows")
POLICIES = {1: BASE_RULES}
POLICIES[2] = (*POLICIES[1], "many_symbols", "duplicate_lines", "odd_word_length")
POLICIES[3] = (
    *POLICIES[2],
    "few_letters",
    "shouting",
    "bullet_lines",
    "ellipsis_lines",
)
CURRENT_POLICY = 3


def rule_mask(rules: Iterable[str]) -> int:
    """Return the failure bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, metrics over its full `text`, and `failure_bits`. No shuffle.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted.
    `n_repeat_words` counts the words inside any 8-word window that occurs at least twice.
    Null or empty text has all-zero metrics and fails only `too_few_words`. A metric exactly at
    a threshold passes. Duplicate rows and rows with null IDs each produce an output row. Empty
    input returns no rows, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    parts = F.struct(words.alias("words"), lines.alias("lines"))
    # A generator blocks predicate pushdown, so downstream filters cannot recompute the metrics.
    metrics = F.transform(
        F.array(parts), lambda part: _compute_metrics(text, part.words, part.lines)
    )
    failure_bits = sum(
        F.expr(predicate).cast("long") * rule_mask([rule])
        for rule, predicate in RULES.items()
    )
    return docs.select("doc_id", F.inline(metrics)).withColumn(
        "failure_bits", failure_bits
    )


def apply_policy(
    ledger: DataFrame,
    version: int = CURRENT_POLICY,
    policies: Mapping[int, Sequence[str]] = POLICIES,
) -> DataFrame:
    """Add or replace `base_failed`, `kept` and `policy_version`. Base rules are always enforced."""
    if version not in policies:
        raise ValueError(f"unknown policy version {version}")
    return ledger.withColumns(
        {
            "base_failed": _masked_failure_bits(rule_mask(BASE_RULES)) != 0,
            "kept": _masked_failure_bits(rule_mask([*BASE_RULES, *policies[version]]))
            == 0,
            "policy_version": F.lit(version),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Mapping[int, Sequence[str]] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy. An empty ledger returns no rows.

    `n_kept` counts documents that pass the policy and `n_failed` those that fail the rule.
    `n_regained` and `words_regained` count the documents and words that would be kept without the
    rule, as they fail no other. `implied_bits` is the mask of the policy's other rules that fail
    whenever this one does, or null if it never fails.
    """
    failure_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(rule_mask([rule])).alias("bit"),
            _masked_failure_bits(rule_mask([*BASE_RULES, *rules])).alias("failed"),
        )
        for version, rules in policies.items()
        for rule in rules
    ]
    failure_bits = F.col("failed")
    rule_bit = F.col("bit")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0

    def sum_if(condition: Column, col_name: str) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        failure_counts.select("documents", "words", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if(failure_bits == 0, "documents").alias("n_kept"),
            sum_if(fails_rule, "documents").alias("n_failed"),
            sum_if(failure_bits == rule_bit, "documents").alias("n_regained"),
            sum_if(failure_bits == rule_bit, "words").alias("words_regained"),
            F.bit_and(F.when(fails_rule, failure_bits.bitwiseXOR(rule_bit))).alias(
                "implied_bits"
            ),
        )
    )


def _masked_failure_bits(mask: int) -> Column:
    return F.col("failure_bits").bitwiseAND(mask)


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def sum_lengths(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    def build_metrics(word_chars: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(word_chars),
            "n_symbols": F.regexp_count(word_chars, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                _may_have_repeated_windows(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_chars": F.length(text),
            "n_lines": F.size(lines),
            "dup_line_chars": sum_lengths(lines) - sum_lengths(F.array_distinct(lines)),
            "n_letters": F.length(word_chars)
            - F.regexp_count(word_chars, F.lit(r"[^\p{L}\p{M}]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matching_lines(
                r"(?s)^.*+(?<=\.\.\.|…|\.\.\.\s|…\s)"
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return once(F.concat_ws("", words), build_metrics)


def _may_have_repeated_windows(words: Column) -> Column:
    """Check for duplicate window hashes. This prefilter skips the exact count for most texts."""

    def hash_windows(hashes: Column) -> Column:
        return F.transform(
            _window_starts(words),
            lambda start: F.xxhash64(
                *(hashes[start + offset] for offset in range(WINDOW_WORDS))
            ),
        )

    window_hashes = once(
        F.transform(words, lambda word: F.xxhash64(word)), hash_windows
    )
    has_duplicates = (
        F.size(F.array_distinct(window_hashes)) <= F.size(words) - WINDOW_WORDS
    )
    return F.when(F.size(words) > WINDOW_WORDS, has_duplicates).otherwise(False)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting to make duplicates adjacent."""
    windows = F.transform(
        _window_starts(words),
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        ),
    )

    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, i: (window.words == F.get(sorted_windows, i - 1).words)
            | (window.words == F.get(sorted_windows, i + 1).words),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return once(
        F.sort_array(once(F.sort_array(windows), find_duplicates).start),
        count_covered_words,
    )


def _window_starts(words: Column) -> Column:
    return F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
