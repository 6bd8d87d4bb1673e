"""Read and write token ids as flat binary files that a trainer can memory-map.

A directory contains shards in ascending ``doc_id`` order. Each shard has three headerless,
little-endian files:

* ``NAME.tokens``: the documents' concatenated token ids, as ``id_bytes``-byte unsigned integers;
* ``NAME.offsets``: each document's start offset, followed by the final end offset, as ``uint64``;
* ``NAME.docs``: each document's id as ``int64``. Null ids sort last and are omitted from this file.

The Parquet table ``manifest`` lists the shards with ``token_base`` and ``doc_base``, the prefix
sums of their sizes. It is written last, so its presence marks the output as complete.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from edgemate.llm.batches import to_binary_array, bounded_ranges, slice_batches
from edgemate.llm.documents import doc_id, text_or_empty
from edgemate.llm.tokenizer import TokenizerFile, document_encoder
from edgemate.plans.files import qualify_path, make_folder, require_absent
from edgemate.plans.tasks import cache_per_worker, register_modules_by_value

MANIFEST = "manifest"
SHARD_EXTENSIONS = ("tokens", "offsets", "docs")
IDS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer: TokenizerFile, end_id: int
) -> None:
    """Tokenize each text, append ``end_id`` and write to ``output_dir``, which must not exist.

    Each task streams one ``doc_id`` range into one shard, on any file system PyArrow supports.
    Files are written to a temporary path and renamed when complete, so task retries are safe.

    A null text is treated as empty. Duplicate rows are preserved, and rows with equal ids are
    ordered by a hash of their text. Empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    require_absent(spark, output_dir)
    make_folder(spark, output_dir)
    uri = qualify_path(spark, output_dir)
    get_encoder = cache_per_worker(spark, lambda: document_encoder(tokenizer, end_id))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if (first_batch := next(slices, None)) is None:
            return
        shard_name = f"part-{TaskContext.get().partitionId():07d}"
        encode, n_docs, n_tokens = get_encoder(), 0, 0
        with ExitStack() as stack:
            files = [
                stack.enter_context(_open_atomic_output(f"{uri}/{shard_name}.{ext}"))
                for ext in SHARD_EXTENSIONS
            ]
            tokens_file, offsets_file, docs_file = files
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], slices):
                ids, offsets = encode(batch["text"])
                tokens_file.write(ids)
                offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
                docs_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
                n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
        yield pa.record_batch(
            {"name": [shard_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    cumulative_window = Window.orderBy("name")
    (
        docs.select(doc_id(), text_or_empty())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, "name string, n_docs long, n_tokens long")
        .select(
            "*",
            (F.sum("n_docs").over(cumulative_window) - col("n_docs")).alias("doc_base"),
            (F.sum("n_tokens").over(cumulative_window) - col("n_tokens")).alias(
                "token_base"
            ),
            lit(tokenizer.id_type(end_id).itemsize).alias("id_bytes"),
        )
        .write.parquet(f"{output_dir}/{MANIFEST}")
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` is a binary column of little-endian ``uint32`` values. Files on a mounted file system
    are memory-mapped; other file systems use range reads.
    """
    uri = qualify_path(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                f"{uri}/{shard['name']}", shard["token_base"], shard["id_bytes"]
            )

    manifest = spark.read.parquet(f"{input_dir}/{MANIFEST}")
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "name")
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.attempt-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def _open(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    if isinstance(fs, LocalFileSystem):
        return pa.memory_map(path)
    return fs.open_input_file(path)


def _read_shard(
    shard_prefix: str, token_base: int, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = [
            stack.enter_context(_open(f"{shard_prefix}.{ext}"))
            for ext in SHARD_EXTENSIONS
        ]
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(docs_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64())]
        )
        for start, stop in bounded_ranges(offsets, IDS_PER_BATCH):
            batch_offsets = offsets[start : stop + 1]
            ids = np.frombuffer(
                tokens_file.read_buffer(
                    (batch_offsets[-1] - batch_offsets[0]) * id_bytes
                ),
                f"<u{id_bytes}",
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": token_base + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": to_binary_array(
                        ids.astype("<u4"), batch_offsets - batch_offsets[0]
                    ),
                }
            )


register_modules_by_value(__name__)
