"""Store a corpus as compressed token files with random access to individual documents.

The files (see ``frames``) hold consecutive ranges of ``doc_id``. A Parquet ``manifest`` with one
row per file is written last, in the same folder. Each task attempt writes uniquely named files and
only those listed in the manifest are read, so failed or retried tasks cannot corrupt the output.
The folder can be on any file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import functools
import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyloom.errors import UnsafeOutputError
from keyloom.llm import corpus
from keyloom.llm.batches import SLICE_BYTES, with_memory_release
from keyloom.llm.encoding import ID_BYTES, make_batch_encoder
from keyloom.llm.frames import FrameReader, FrameWriter
from keyloom.operators.skew import lookup_join
from keyloom.operators.windows import SlicedWindow, nearest, total
from keyloom.settings import task_count
from keyloom.sources.files import Folder
from keyloom.sources.scratch import materialize
from keyloom.sources.tables import read_table

_FILES_SCHEMA = (
    "file string, first_id bigint, last_id bigint, documents bigint, tokens bigint"
)
_MANIFEST_SCHEMA = f"{_FILES_SCHEMA}, start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_WRITE_BUFFER_BYTES = 2**20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    documents_per_file: int = 100_000,
    level: int = 3,
) -> None:
    """Tokenize all documents and write them to the new folder ``path``, sorted by ``doc_id``.

    Null IDs sort first, and rows with duplicate IDs are ordered by a hash of their text. A null
    text is stored as just ``end_id``. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise UnsafeOutputError(f"{path} is not empty")
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    write = functools.partial(
        _write_files,
        folder=folder.create().uri(),
        id_bytes=2 if max_token_id < 2**16 else ID_BYTES,
        documents_per_file=documents_per_file,
        level=level,
    )
    # Text is smaller than its token IDs, so sort first and tokenize in the writing task.
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = corpus.select_texts(docs).repartitionByRange(
        task_count(spark), *sort_keys
    )
    encode = make_batch_encoder(tokenizer_path, end_id)
    file_stats = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        with_memory_release(lambda batches: write(encode(batches))), _FILES_SCHEMA
    )
    files = materialize(
        file_stats.withColumn("place", F.monotonically_increasing_id()), "token-files"
    )
    with_offsets = SlicedWindow.fit(files, [], ["place"]).scan(
        files, {"end": total("tokens")}
    )
    manifest = with_offsets.withColumn("start", F.col("end") - F.col("tokens")).drop(
        "place", "end"
    )
    manifest.write.parquet((folder / "manifest").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored documents as ``(doc_id, start, n_tokens, token_ids)``, verifying checksums.

    ``start`` is the document's token offset in the corpus. ``token_ids`` has the same format as in
    ``encode_documents``.
    """
    files = (
        _read_manifest(spark, path)
        .select("file", "start")
        .repartition(task_count(spark))
    )
    return files.mapInArrow(
        functools.partial(_read_files, Folder(spark, path).uri()), _DOCUMENTS_SCHEMA
    )


def read_documents(path: str, doc_ids: DataFrame) -> DataFrame:
    """Look up each ``doc_id`` in ``doc_ids``, reading only the files and frames required.

    The output has the same schema as ``read_token_files``. Null and unknown IDs produce no rows,
    and the requested IDs are deduplicated.
    """
    spark = doc_ids.sparkSession
    files = _read_manifest(spark, path).dropna(subset=["first_id"])
    requested_ids = doc_ids.select(corpus.doc_id()).dropna().distinct()
    # An ID can only be in the files with the greatest ``first_id`` at or below it (an as-of join),
    # or in those whose ``last_id`` equals it.
    starts_and_ids = files.select(
        F.col("first_id").alias("doc_id"), F.lit(False).alias("asked")
    ).union(requested_ids.withColumn("asked", F.lit(True)))
    with_first_id = SlicedWindow.fit(starts_and_ids, [], ["doc_id"], ["asked"]).scan(
        starts_and_ids, {"first_id": nearest(F.when(~F.col("asked"), F.col("doc_id")))}
    )
    asof_matches = lookup_join(
        with_first_id.filter("asked").dropna(), files, ["first_id"]
    )
    last_id_matches = requested_ids.join(files, F.col("doc_id") == F.col("last_id"))
    requests = (
        asof_matches.filter(F.col("doc_id") < F.col("last_id"))
        .select(*last_id_matches.columns)
        .union(last_id_matches)
        .select("file", "start", "doc_id")
        .repartitionByRange(task_count(spark), "start", "doc_id")
        .sortWithinPartitions("start")
    )
    return requests.mapInArrow(
        functools.partial(_read_files, Folder(spark, path).uri()), _DOCUMENTS_SCHEMA
    )


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, (Folder(spark, path) / "manifest").path, _MANIFEST_SCHEMA)


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    id_bytes: int,
    documents_per_file: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    documents = (
        (doc_id, np.frombuffer(token_ids, "<u4"))
        for batch in batches
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), batch["token_ids"].to_pylist()
        )
    )
    for first_document in documents:
        file_name = f"tokens-{first_document[0]}-{uuid.uuid4().hex}.zst"
        with fs.open_output_stream(
            f"{root}/{file_name}", None, _WRITE_BUFFER_BYTES
        ) as stream:
            writer = FrameWriter(stream, id_bytes, level)
            writer.add(*first_document)
            for document in itertools.islice(documents, documents_per_file - 1):
                writer.add(*document)
            writer.finish()
        id_range = pc.min_max(pa.array(writer.doc_ids, pa.int64()))
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_id": pa.array([id_range["min"]]),
                "last_id": pa.array([id_range["max"]]),
                "documents": [len(writer.doc_ids)],
                "tokens": [writer.tokens],
            }
        )


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read whole files for ``(file, start)`` rows, or documents for ``(file, start, doc_id)``."""
    fs, root = FileSystem.from_uri(folder)
    for batch in batches:
        by_file = itertools.groupby(
            batch.to_pylist(), lambda row: (row["file"], row["start"])
        )
        for (file_name, file_start), requests in by_file:
            with fs.open_input_file(f"{root}/{file_name}") as file:
                reader = FrameReader(file)
                frames = np.arange(len(reader.lengths))
                if "doc_id" in batch.column_names:
                    requested_ids = pa.array(
                        [row["doc_id"] for row in requests], pa.int64()
                    )
                    frames = np.flatnonzero(pc.is_in(reader.doc_ids, requested_ids))
                yield from _read_frames(reader, frames, file_start)


def _read_frames(
    reader: FrameReader, frames: np.ndarray, file_start: int
) -> Iterator[pa.RecordBatch]:
    token_offsets = file_start + np.cumsum(reader.lengths) - reader.lengths
    batch_indices = np.cumsum(reader.lengths[frames]) * ID_BYTES // SLICE_BYTES
    for batch_frames in np.split(frames, np.flatnonzero(np.diff(batch_indices)) + 1):
        token_ids = [
            reader.ids(frame).astype("<u4").tobytes() for frame in batch_frames.tolist()
        ]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(batch_frames),
                "start": token_offsets[batch_frames],
                "n_tokens": reader.lengths[batch_frames],
                "token_ids": pa.array(token_ids, pa.binary()),
            }
        )
