"""Read and write token IDs as flat binary files that can be memory-mapped for training.

A folder holds shards of documents in ascending ``doc_id`` order. Each shard consists of three
headerless little-endian files:

- ``<name>.tokens``: all token IDs, as uint16, or uint32 if the vocabulary requires it;
- ``<name>.offsets``: each document's start offset and the last document's end offset, in tokens,
  as uint64;
- ``<name>.docs``: each document's ID, as int64.

The Parquet table ``manifest`` lists the shards. A shard's ``first_token`` is the total token count
of all earlier shards; adding it to the shard's offsets gives positions in the whole corpus.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain
from math import ceil
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from duewatch.llm.batches import runs, slice_batches, values
from duewatch.llm.frames import select_text_bytes, stage, total
from duewatch.llm.tokenizing import Vocabulary
from duewatch.operators.ordered import sliced_scan
from duewatch.sources.storage import qualify_path

SHARD_BYTES = 64 * 2**20
TOKENS_PER_READ = 2**21

_SHARD_EXTENSIONS = ("tokens", "offsets", "docs")
_SHARD_SCHEMA = "shard bigint, name string, dtype string, n_docs bigint, n_without_id bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write each document's token IDs followed by the end token, and return the manifest.

    ``folder`` must not already contain a manifest, and must be accessible to all executors through
    a mount or a filesystem that pyarrow supports. Each shard covers about ``shard_bytes`` of text.
    Every task attempt writes under a unique name, and the manifest is written last and lists one
    completed attempt per shard, so losing an executor cannot corrupt the output.

    Null or empty text produces only the end token, and text is never truncated. Every row is
    written, ordered by ``doc_id`` with nulls first and ties broken by text.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    texts = select_text_bytes(docs)
    n_shards = max(ceil(total(texts, octet_length("text") + 16) / shard_bytes), 1)
    shards = stage(
        texts.repartitionByRange(n_shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(partial(_write_shard, folder, vocabulary), _SHARD_SCHEMA)
    )
    first_token = (col("n_tokens_so_far") - col("n_tokens")).alias("first_token")
    manifest = sliced_scan(shards, [], ["shard"], sums=["n_tokens"])
    manifest.select(*shards.columns, first_token).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, memory-mapping the files where the filesystem supports it.

    ``start`` is the total token count of all preceding documents. ``token_ids`` holds ``n_tokens``
    little-endian uint32 values, regardless of the stored dtype.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned_manifest = manifest.repartitionById(
        max(manifest.count(), 1), col("shard").cast("int")
    )
    return partitioned_manifest.mapInArrow(
        partial(_read_shards, folder), _DOCUMENT_SCHEMA
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    uri = urlsplit(folder)
    if uri.scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    scheme = "s3" if uri.scheme == "s3a" else uri.scheme
    return fs.FileSystem.from_uri(uri._replace(scheme=scheme).geturl())


def _write_shard(
    folder: str, vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sliced_batches = slice_batches(batches, "text")
    if (first_batch := next(sliced_batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid4().hex}"
    encode = vocabulary.encoder()
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    n_docs = n_without_id = n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_file = (
            stack.enter_context(filesystem.open_output_stream(f"{path}/{name}.{ext}"))
            for ext in _SHARD_EXTENSIONS
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], sliced_batches):
            encoded = [encode(text) for text in values(batch["text"])]
            end_offsets = n_tokens + np.cumsum([len(ids) for ids in encoded])
            token_file.write(np.concatenate(encoded))
            offset_file.write(end_offsets.astype("<u8"))
            doc_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_docs += len(batch)
            n_without_id += batch["doc_id"].null_count
            n_tokens = int(end_offsets[-1])
    counts = {"n_docs": n_docs, "n_without_id": n_without_id, "n_tokens": n_tokens}
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard_id, "name": name, "dtype": vocabulary.dtype, **counts}]
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with ExitStack() as stack:
            paths = (f"{path}/{shard['name']}.{ext}" for ext in _SHARD_EXTENSIONS)
            files = [
                stack.enter_context(filesystem.open_input_file(file)) for file in paths
            ]
            yield from _read_shard(shard, *files)


def _read_shard(
    shard: dict,
    token_file: pa.NativeFile,
    offset_file: pa.NativeFile,
    doc_file: pa.NativeFile,
) -> Iterator[pa.RecordBatch]:
    dtype = np.dtype(shard["dtype"])
    offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
    doc_ids = np.frombuffer(doc_file.read_buffer(), "<i8")
    sizes = (len(offsets) - 1, len(doc_ids), token_file.size())
    if sizes != (shard["n_docs"], shard["n_docs"], shard["n_tokens"] * dtype.itemsize):
        raise OSError(
            f"The files of {shard['name']} are not as long as the manifest says."
        )
    for start, end in runs(offsets[:-1] // TOKENS_PER_READ):
        bounds = offsets[start : end + 1] - offsets[start]
        ids = np.frombuffer(
            token_file.read_buffer(bounds[-1] * dtype.itemsize), dtype
        ).astype("<u4")
        is_null_id = np.arange(start, end) < shard["n_without_id"]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[start:end], mask=is_null_id),
                "start": shard["first_token"] + offsets[start:end],
                "n_tokens": np.diff(bounds),
                "token_ids": [
                    doc_tokens.tobytes() for doc_tokens in np.split(ids, bounds[1:-1])
                ],
            }
        )
