"""Column expressions for comparing, validating and normalizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns and replacements that normalize a lowercased SQL batch, applied in this order.
QUERY_NORMALIZATION_RULES = (
    (r"'[^']*'", "?"),
    (r"[0-9]+", "?"),
    (r"[ \t\r\n]+", " "),
    (r"\?[?, ]*\?", "?"),
)


def match_key(text: Column | str) -> Column:
    """Normalize a name or email for matching by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or space-only text. Tabs do not count as spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def starts_with(text: Column | str, prefix: str) -> Column:
    """Check for a case-insensitive prefix, treating wildcard characters in `prefix` as literals."""
    return F.lower(text).startswith(F.lower(F.lit(prefix)))


def looks_like_email(text: Column | str) -> Column:
    """Return true if the text contains an '@' with a '.' anywhere after it, and false for null."""
    at_position = F.instr(text, "@")
    return F.coalesce(
        (at_position > 0) & F.substr(text, at_position).contains("."), F.lit(False)
    )


def phone_digits(number: Column | str) -> Column:
    """Extract the digits of a phone number, returning null for an all-zero placeholder."""
    digits = F.regexp_replace(number, "[^0-9]", "")
    return F.when(digits.rlike("[1-9]"), digits)


def row_guid(table: str, key: Column | str) -> Column:
    """Derive a deterministic GUID from the table and key, so task retries write the same value."""
    digest = F.md5(F.concat_ws(":", F.lit(table), key))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def extract_statement(
    batch_text: Column, start_offset: Column, end_offset: Column
) -> Column:
    """Extract a single statement from a SQL batch.

    Offsets are zero-based with two bytes per character; an end of -1 means the end of the batch.
    Return null if either offset is null or the start offset is negative.
    """
    start_position = F.floor(start_offset / 2) + 1
    num_chars = F.floor((end_offset.cast("long") - start_offset) / 2) + 1
    length = F.when(end_offset == -1, F.length(batch_text)).otherwise(
        F.greatest(num_chars, F.lit(0))
    )
    return F.when(
        (start_offset >= 0) & end_offset.isNotNull(),
        F.substr(batch_text, start_position.cast("int"), length.cast("int")),
    )


def normalize_query(sql_text: Column | str) -> Column:
    """Lowercase a query, replace literals and literal lists with '?', and collapse whitespace."""
    normalized = F.lower(sql_text)
    for pattern, replacement in QUERY_NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.trim(normalized)
