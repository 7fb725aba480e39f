"""Write web pages to WARC archives with payload deduplication, and read them back."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkeeper.llm.batches import batch_builder
from tillkeeper.llm.task_files import resolve_filesystem
from tillkeeper.llm.warc_format import format_record
from tillkeeper.operators.skew import skew_aware_join
from tillkeeper.sources.files import qualify_path
from tillkeeper.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 10**9
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_SCHEMA = "path string, size long, n_records long"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new directory and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest page_id gets a
    `response` record and the rest get `revisit` records that reference it. Each task writes
    uniquely named files of about `file_bytes`. The manifest lists only files from successful
    tasks, so retries neither lose nor duplicate records.

    Null html becomes an empty payload and a null url becomes `about:blank`. Whitespace and
    non-ASCII characters in URLs are percent-encoded. Duplicate rows each produce a record of the
    same type. A page with a null id is never a revisit target, and pages are never split across
    records. Empty input writes no WARC files, and extra columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )

    output_uri = qualify_path(spark, output_dir)
    crawl_id = uuid.uuid4().hex
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    build_batch = batch_builder(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            format_record(*_build_page_record(crawl_id, date, **page), compress)
            for batch in batches
            for page in batch.to_pylist()
        )
        filesystem, path = resolve_filesystem(output_uri)
        filesystem.create_dir(path)
        for record in records:
            filename = f"pages-{uuid.uuid4().hex}.warc{'.gz' if compress else ''}"
            with filesystem.open_output_stream(
                f"{path}/{filename}", None, 2**20
            ) as stream:
                size, count = stream.write(record), 1
                while size < file_bytes and (next_record := next(records, None)):
                    size, count = size + stream.write(next_record), count + 1
            yield build_batch([f"{output_uri}/{filename}"], [size], [count])

    manifest = skew_aware_join(hashed_pages, originals, "digest", "left").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{output_uri}/manifest")
    return read_manifest(spark, output_uri)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the (path, size, n_records) manifest that `write_pages` wrote to `archive_dir`."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract pages from WARC records, with the size and SHA-256 of each full payload.

    For responses, both values are computed from the payload. Revisits have a null `payload`, so
    the values come from their headers, and `refers_to` identifies the original page. Page ids are
    null for archives written by other tools.
    """
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.regexp_extract("http_header", r"(?im)^content-length: *(\d+)", 1)
    return records.filter(F.col("record_type").isin("response", "revisit")).select(
        _parse_page_id("record_id").alias("page_id"),
        F.when(is_revisit, content_length.try_cast("long"))
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(
            is_revisit,
            F.regexp_substr("stated_digest", F.lit("(?<=^sha256:)[0-9a-f]{64}$")),
        )
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        "url",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Fill in revisit payloads in `extract_pages` output by joining to responses on digest."""
    revisits = pages.filter("record_type = 'revisit'").drop("payload")
    responses = pages.filter("record_type = 'response'")
    revisit_digests = revisits.select("payload_digest").distinct()
    payloads = skew_aware_join(
        responses, revisit_digests, "payload_digest", "left_semi"
    )
    payloads = payloads.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    return responses.unionByName(
        skew_aware_join(revisits, payloads, "payload_digest", "left")
    )


def _parse_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(
        record_id_col, r"^<urn:crawl:\w+:page:(-?\d+)>$", 1
    ).try_cast("long")


def _build_page_record(
    crawl_id: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    id_suffix = f"unnumbered:{digest}" if page_id is None else f"page:{page_id}"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:crawl:{crawl_id}:{id_suffix}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original in (None, page_id):
        return fields, http_header + payload
    fields["WARC-Type"], fields["WARC-Profile"] = "revisit", REVISIT_PROFILE
    fields["WARC-Refers-To"] = f"<urn:crawl:{crawl_id}:page:{original}>"
    return fields, http_header
