import gzip
import hashlib
import random
import shutil
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.llm.texts import random_text, table, with_conflicting_columns
from tests.support import assert_matches_sql, lookup, collect_tuples
from tillkeeper.llm import queries, warc
from tillkeeper.llm.queries_sql import ARCHIVED_PAYLOADS
from tillkeeper.llm.warc_format import format_record
from tillkeeper.llm.warc_reader import list_archives, read_records

PAGES_SCHEMA = "page_id long, url string, html string"


def resource(record_id, block, compress=False):
    record = format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, False
    )
    # Level 0 stores the bytes uncompressed, so gzip members nested in a payload stay visible.
    return gzip.compress(record, 0) if compress else record


@pytest.mark.parametrize("compress", [False, True])
def test_write_read_round_trip_preserves_pages(spark, tmp_path, compress):
    short_html, long_html = "é" * 49 + "x", "é" * 50
    fake_record = resource(
        "<urn:crawl:1:page:666>", b"made up to look like a record"
    ).decode()
    payloads = {
        5: long_html,
        -3: long_html,
        9: long_html,
        1: short_html,
        2: short_html,
        3: None,
        4: "",
        6: fake_record * 3,
    }
    payloads |= {7: "\r\n\r\n" + random_text(1, 40_000), None: long_html}
    rows = [
        (page_id, "http://x.example/é ?\r\nA: b", html)
        for page_id, html in payloads.items()
    ]
    rows += [(8, None, "twice" * 30)] * 2

    pages_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
    manifest_df = warc.write_pages(
        pages_df, str(tmp_path / "a b"), compress, file_bytes=2000
    )
    extracted_df = warc.extract_pages(read_records(manifest_df, piece_bytes=50_000))

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id in (5, 9, None)
        type_and_reference = ("revisit", -3) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
            payload,
        )

    resolved_rows = collect_tuples(warc.resolve_revisits(extracted_df).drop("url"))
    assert Counter(resolved_rows) == Counter(
        make_expected_row(page_id, html) for page_id, _, html in rows
    )
    expected_urls = {"about:blank", "http://x.example/%C3%A9%20?%0D%0AA:%20b"}
    assert {url for (url,) in collect_tuples(extracted_df, "url")} == expected_urls
    if compress:
        files = (tmp_path / "a b").glob("*.gz")
        assert all(
            gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
            for file in files
        )


@pytest.mark.parametrize(
    ("compress", "piece_bytes"), [(False, 601), (True, 997), (False, 10**6)]
)
def test_records_inside_payloads_are_rejected(spark, tmp_path, compress, piece_bytes):
    rng = random.Random(3)
    nested_record = resource("<nested>", b"inner", compress)
    # With its trailer truncated, a nested record ends at the same offset as the enclosing record.
    blocks = [
        b"x" * 7 * n + nested_record * rng.randrange(12) + nested_record[:-4]
        for n in range(12)
    ]
    records = [resource(f"<{n}>", block, compress) for n, block in enumerate(blocks)]
    (tmp_path / "nested.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()

    archives_df = list_archives(spark, f"{tmp_path}/*.warc")
    records_df = read_records(archives_df.union(archives_df), piece_bytes)
    assert lookup(records_df, "record_id", "payload") == {
        f"<{n}>": b for n, b in enumerate(blocks)
    }


@pytest.mark.parametrize("intact", [0, 2])
def test_corrupt_record_raises_if_strict_else_skips_rest_of_file(
    spark, tmp_path, intact
):
    records = [resource(f"<{n}>", b"x" * 400) for n in range(4)]
    # Corrupt the version line of one record.
    records[intact] = records[intact].replace(b"WARC/", b"WARP/")
    (tmp_path / "damaged.warc").write_bytes(b"".join(records))
    archives_df = list_archives(spark, str(tmp_path))
    with pytest.raises(PythonException, match="no whole WARC record"):
        read_records(archives_df, 900).collect()
    assert read_records(archives_df, 900, strict=False).count() == intact


def test_orphan_files_from_failed_attempts_are_ignored(spark, tmp_path):
    warc.write_pages(table(spark, PAGES_SCHEMA, [(1, "u", "page")]), str(tmp_path))
    shutil.copy(next(tmp_path.glob("*.gz")), tmp_path / "pages-lost-executor.warc.gz")
    assert read_records(warc.read_manifest(spark, str(tmp_path))).count() == 1


def test_empty_input_yields_no_pages(spark, tmp_path):
    manifest_df = warc.write_pages(table(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert warc.extract_pages(read_records(manifest_df)).isEmpty()


def test_archive_pages_matches_reference_sql(spark, small_dir):
    pages_df = queries.archive_pages(spark, small_dir).drop("url")
    assert_matches_sql(pages_df, ARCHIVED_PAYLOADS, small_dir)
