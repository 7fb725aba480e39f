"""Detect licenses by matching digests of normalized text.

Documents and catalog texts are normalized the same way, ignoring case, punctuation, whitespace,
list numbers, copyright lines and spelling variants. The result must match exactly, so a license
with an added or modified clause is not mistaken for the original, and a passing mention does not
count as a grant.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.llm.expressions import once
from tillkeeper.llm.license_texts import TERMS, LicenseText, default_license_texts

MAX_LICENSE_TEXTS = 200_000
PREFIX_CHARS = 3

# Maps equivalent spellings in license texts to their canonical form.
CANONICAL_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "https": "http",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

_COPYRIGHT_LINE_PATTERN = r"(?:copyright\h*+(?:\(c\)|©|:|\d{4})|©|\(c\)\h*+\d{4})[^\n]*?(?=all rights reserved|\n|\z)"
_LIST_NUMBER_PATTERN = r"\d{1,2}[.)]\h"
_IGNORED_PATTERN = (
    rf"\n[\h#*/;%!<>-]*+(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"
)


def canonical_lines(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and newlines, using canonical spellings.

    Copyright lines and list numbers are removed.
    """
    text = F.lower(F.concat(F.lit("\n"), F.coalesce(text.cast("string"), F.lit(""))))
    text = F.replace(
        F.regexp_replace(text, _IGNORED_PATTERN, "\n"), F.lit(" & "), F.lit("and")
    )
    text = F.regexp_replace(text, r"[^a-z\n\p{L}\p{N}]++", "")
    for variant, canonical in CANONICAL_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def scan(docs: DataFrame, catalog: Sequence[LicenseText] | None = None) -> DataFrame:
    """Return the detected `licenses`, their strictest `terms` and `is_license_text` per `doc_id`.

    A match on the full text sets `is_license_text`. Whole lines and sequences of whole paragraphs
    are also matched to detect embedded licenses. `terms` is `reserved` if rights are reserved and
    no license is granted, and `unknown` if nothing matches, including for null or empty text.

    Texts are never truncated, and a text shared by two licenses matches both. Rows with the same
    id, including null, are treated as one document. Empty input returns no rows, and other columns
    are ignored.
    """
    catalog = default_license_texts() if catalog is None else catalog
    if not 0 < len(catalog) <= MAX_LICENSE_TEXTS:
        raise ValueError(f"there must be from 1 to {MAX_LICENSE_TEXTS} known texts")
    spark = docs.sparkSession
    normalized_text = _join_lines(canonical_lines(F.col("text")))
    catalog_table = (
        spark.createDataFrame(
            pa.Table.from_pylist([entry._asdict() for entry in catalog])
        )
        .select("license_id", "terms", normalized_text.alias("wording"))
        .toArrow()
    )
    known_texts = set(filter(None, catalog_table["wording"].to_pylist()))
    digests_df = spark.createDataFrame(catalog_table).select(
        "license_id", "terms", _digest(known_texts)
    )

    passages = once(
        canonical_lines(F.col("text")),
        lambda text: _candidate_passages(text, known_texts),
    )
    joined_df = (
        docs.select("doc_id", F.posexplode(passages).alias("position", "wording"))
        .select("doc_id", "position", _digest(known_texts))
        .join(F.broadcast(digests_df), "digest", "left")
    )
    is_match = F.col("license_id").isNotNull()
    strictness = F.when(is_match, F.array_position(F.lit(list(TERMS)), F.col("terms")))
    return joined_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license_id")).alias("licenses"),
        F.coalesce(F.max_by("terms", strictness), F.lit("unknown")).alias("terms"),
        F.bool_or(is_match & (F.col("position") == 0)).alias("is_license_text"),
    )


def _digest(known_texts: set[str]) -> Column:
    """Return the SHA-256 of the `wording` column, or null if no known text has the same length."""
    is_candidate = _has_known_length(F.col("wording"), known_texts)
    return F.when(is_candidate, F.sha2("wording", 256)).alias("digest")


def _has_known_length(text: Column, known_texts: set[str]) -> Column:
    return F.length(text).isin(sorted({len(known) for known in known_texts}))


def _join_lines(text: Column) -> Column:
    """Concatenate lines, dropping "all rights reserved" as boilerplate if more text follows."""
    joined = F.replace(text, F.lit("\n"), F.lit(""))
    return F.regexp_replace(joined, "allrightsreserved(?=.)", "")


def _candidate_passages(text: Column, known_texts: set[str]) -> Column:
    """Return the full normalized text, then any lines and paragraph spans that could match."""
    prefixes = sorted({known[:PREFIX_CHARS] for known in known_texts})
    max_length = max(map(len, known_texts), default=0)
    empty_array = F.array().cast("array<string>")

    def filter_by_length(passages: Column) -> Column:
        return F.filter(
            passages, lambda passage: _has_known_length(passage, known_texts)
        )

    def add_paragraph(acc: Column, paragraph: Column) -> Column:
        has_known_prefix = F.substring(paragraph, 1, PREFIX_CHARS).isin(prefixes)
        active = F.when(has_known_prefix, F.array_append(acc.growing, "")).otherwise(
            acc.growing
        )
        within_limit = F.filter(
            active, lambda span: F.length(span) + F.length(paragraph) <= max_length
        )
        extended = F.transform(within_limit, lambda span: F.concat(span, paragraph))
        candidates = F.array_union(acc.found, filter_by_length(extended))
        return F.struct(extended.alias("growing"), candidates.alias("found"))

    spans = F.aggregate(
        F.transform(F.split(text, "\n\n"), _join_lines),
        F.struct(empty_array.alias("growing"), empty_array.alias("found")),
        add_paragraph,
        lambda acc: acc.found,
    )
    return F.concat(
        F.array(_join_lines(text)), filter_by_length(F.split(text, "\n")), spans
    )
