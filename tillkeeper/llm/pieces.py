"""SentencePiece encoding and decoding of documents.

Only distinct words are segmented, and document text is never shuffled. Input files are hashed into
regions of about one gigabyte. Each region has a persisted lexicon mapping its words to token IDs,
which tasks read to encode the documents. Regardless of corpus size, no word becomes a hot key,
lexicon size stays bounded, and only the piece table is broadcast.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillkeeper.llm.arrays import run_starts
from tillkeeper.llm.batches import (
    batch_builder,
    map_batches,
    iter_text_chunks,
    valid_text,
)
from tillkeeper.llm.piece_lattice import segment
from tillkeeper.llm.piece_model import PieceModel
from tillkeeper.llm.task_files import resolve_filesystem
from tillkeeper.sources.files import qualify_path
from tillkeeper.sources.scratch import materialize, create_scratch_folder

REGION_BYTES = 2**30
BLOCK_BYTES = 16 * 2**20
LEXICON_BATCH_ROWS = 2**18

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long, round_trip boolean"


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Tokenize each full `text` and return `keep` plus `token_ids`, `n_tokens` and `round_trip`.

    `round_trip` indicates whether decoding the IDs reproduces the text. It is false if the model's
    normalization changed the text, or if the text contains U+2581, the space symbol. Token IDs
    match those produced by the SentencePiece library.

    Null or empty text has no tokens. Tied merges apply left to right, and ties between unigram
    paths are broken by the earlier boundary. Duplicate rows and rows with null IDs each produce an
    output row. Empty input returns no rows; columns not in `keep` are ignored.
    """
    added_schema = StructType.fromDDL(_ENCODED_SCHEMA)
    keep = [name for name in keep if name not in added_schema.names]
    region_docs, n_regions = _with_regions(docs, keep, region_bytes)
    lexicon_dir = _write_lexicons(region_docs, model, n_regions)
    schema = StructType([region_docs.schema["kept"], *added_schema]).toNullable()
    build_batch = batch_builder(schema)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region, chunks in _iter_blocks(batches):
            for chunk, tokens in zip(
                chunks, _tokenize_block(chunks, model, f"{lexicon_dir}/region={region}")
            ):
                texts = chunk["text"].fill_null("").cast(pa.large_binary())
                round_trip = pc.equal(model.decode(tokens), texts)
                yield build_batch(
                    chunk["kept"], tokens, pc.list_value_length(tokens), round_trip
                )

    return map_batches(region_docs, encode_batches, schema).select(
        "kept.*", *added_schema.names
    )


def decode(
    tokens: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `token_ids`, returning the `keep` columns and `text`.

    A null or empty list decodes to empty text. Control IDs are skipped, null and out-of-range IDs
    decode to the unknown marker, and byte pieces that are invalid UTF-8 decode to U+FFFD.
    """
    passthrough = F.struct(*(name for name in keep if name != "text")).alias("kept")
    encoded_docs = tokens.select(passthrough, F.col("token_ids").cast("array<long>"))
    schema = (
        StructType([encoded_docs.schema["kept"]]).add("text", "binary").toNullable()
    )
    build_batch = batch_builder(schema)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_batch(batch["kept"], model.decode(batch["token_ids"]))
            for batch in batches
        )

    return map_batches(encoded_docs, decode_batches, schema).select(
        "kept.*", valid_text()
    )


def _with_regions(
    docs: DataFrame, keep: list[str], region_bytes: int
) -> tuple[DataFrame, int]:
    """Return (kept, text, region) rows and the number of regions.

    Regions are assigned by source file, so they are deterministic across retries.
    """
    df = docs.select(F.struct(*keep).alias("kept"), valid_text())
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        df = materialize(df)
        metadata = df.metadataColumn("_metadata")
    file_sizes = df.groupBy(metadata.file_path).agg(
        F.max(metadata.file_size).alias("size")
    )
    n_regions = math.ceil(
        (file_sizes.agg(F.sum("size")).first()[0] or 1) / region_bytes
    )
    region = F.pmod(F.hash(metadata.file_path), F.lit(n_regions)).alias("region")
    return df.select("kept", "text", region), n_regions


def _write_lexicons(docs: DataFrame, model: PieceModel, n_regions: int) -> str:
    """Segment each region's distinct words, write them to Parquet, and return the directory."""
    spark = docs.sparkSession
    build_batch = batch_builder("region int, word string")

    def extract_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region, chunks in _iter_blocks(batches):
            words_by_chunk = [
                model.words(chunk["text"])[0].unique() for chunk in chunks
            ]
            words = pa.chunked_array(words_by_chunk).unique()
            yield build_batch(np.full(len(words), region, np.int32), words)

    # Each word explodes into dozens of edges, so use smaller partitions than a default shuffle.
    # Pre-sort the words so their edges are already in order when Spark sorts to aggregate them.
    tasks_per_region = math.ceil(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")) / n_regions
    )
    partition_id = F.col("region") * tasks_per_region + F.pmod(
        F.hash("word"), F.lit(tasks_per_region)
    )
    words = (
        map_batches(docs.drop("kept"), extract_words, "region int, word string")
        .select("word", partition_id.alias("task"))
        .repartitionById(n_regions * tasks_per_region, "task")
        .distinct()
        .sortWithinPartitions("word")
    )
    region = F.expr(f"task DIV {tasks_per_region}")
    lexicons = segment(words, model, ["task"]).withColumn("region", region)
    lexicon_dir = qualify_path(spark, f"{create_scratch_folder(spark)}/lexicons")
    lexicons.drop("task").write.partitionBy("region").parquet(lexicon_dir)
    return lexicon_dir


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Group consecutive chunks from the same region into blocks of up to about `BLOCK_BYTES`."""
    region, chunks, size = None, [], 0
    for batch in batches:
        regions = batch["region"].to_numpy()
        for start, stop in pairwise([*run_starts(regions), len(batch)]):
            for chunk in iter_text_chunks([batch[start:stop]]):
                if chunks and (regions[start] != region or size >= BLOCK_BYTES):
                    yield region, chunks
                    chunks, size = [], 0
                region = int(regions[start])
                size = size + chunk.nbytes
                chunks.append(chunk)
    if chunks:
        yield region, chunks


def _tokenize_block(
    chunks: list[pa.RecordBatch], model: PieceModel, lexicon_path: str
) -> Iterator[pa.Array]:
    """Yield the token ID lists for each chunk in a block, scanning the lexicon only once."""
    words, indexed_chunks = _dictionary_encode_words(chunks, model)
    pa.default_memory_pool().release_unused()
    ids = _look_up_token_ids(words, lexicon_path)
    for indices, offsets in indexed_chunks:
        yield model.join(ids.take(indices), offsets)


def _dictionary_encode_words(
    chunks: list[pa.RecordBatch], model: PieceModel
) -> tuple[pa.Array, list[tuple]]:
    """Return a block's distinct words and each chunk's (dictionary indices, per-text offsets)."""
    pretokenized = (model.words(chunk["text"]) for chunk in chunks)
    encoded = [(words.dictionary_encode(), offsets) for words, offsets in pretokenized]
    unified = pa.concat_arrays(
        [words.dictionary for words, _ in encoded]
    ).dictionary_encode()
    indexed_chunks, indices = [], unified.indices
    while encoded:
        words, offsets = encoded.pop(0)
        indexed_chunks.append((indices.take(words.indices), offsets))
        indices = indices[len(words.dictionary) :]
    return unified.dictionary, indexed_chunks


def _look_up_token_ids(words: pa.Array, lexicon_path: str) -> pa.Array:
    """Return each word's token IDs, streaming the lexicon and retaining only matching rows."""
    if not len(words):
        return pa.array([], pa.list_(pa.int32()))
    matches = []
    for entries in _stream_lexicon(lexicon_path):
        indices = pc.index_in(entries["word"], words)
        matches.append(
            pa.table({"place": indices, "ids": entries["ids"]}).filter(
                indices.is_valid()
            )
        )
    if sum(map(len, matches)) != len(words):
        raise RuntimeError("the documents changed while they were being encoded")
    return pa.concat_tables(matches).sort_by("place")["ids"].combine_chunks()


def _stream_lexicon(lexicon_path: str) -> Iterator[pa.Table]:
    """Read the lexicon in bounded batches, avoiding a dataset scan's threads and read-ahead."""
    filesystem, path = resolve_filesystem(lexicon_path)
    batches = []
    for file_path in ds.dataset(path, filesystem=filesystem).files:
        with pq.ParquetFile(file_path, filesystem=filesystem) as file:
            for batch in file.iter_batches(use_threads=False):
                batches.append(batch)
                if sum(map(len, batches)) >= LEXICON_BATCH_ROWS:
                    yield pa.Table.from_batches(batches)
                    batches = []
    if batches:
        yield pa.Table.from_batches(batches)
