"""Bit-packed token id files that give training jobs random access using only NumPy.

File layout, in order (all values are little-endian):

* blocks of `BLOCK_IDS` token ids (the last may be shorter), packed at the minimum bit width for the vocabulary;
* the byte offset of each block, plus the end offset of the last block (int64);
* the token offset of each document, plus the end offset of the last document (int64);
* the document ids (int64), followed by their null flags (one byte each);
* a trailer: magic bytes, bits per id, ids per block, block count and document count.

A dataset folder contains these files under ``shards`` and a Parquet ``manifest`` that lists them in order. Each
task attempt uses unique file names and only successful attempts are recorded in the manifest, so executor loss at
worst leaves orphaned files. I/O uses ``pyarrow.fs``, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import re
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from ledgerloom.llm.ragged import TOKEN_ID, Ragged, lengths_to_offsets, run_offsets
from ledgerloom.llm.subwords import SubwordEncoder
from ledgerloom.llm.tasks import select_id_and_text, map_partitions
from ledgerloom.sources.files import resolve_uri

BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 27
_IDS_PER_READ = 1 << 20
_MAGIC = b"PACKIDS1"
_TRAILER = struct.Struct("<8sIIQQ")
_OFFSET = np.dtype("<i8")


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ``ids`` using ``bits`` bits each (at most 32), least significant bit first."""
    bit_matrix = np.unpackbits(
        ids.astype(TOKEN_ID).view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from the output of `pack_bits`.

    Each group of eight ids occupies exactly ``bits`` bytes, so eight strided reads decode all ids.
    """
    n_groups = -(-count // 8)
    padded = packed + bytes(bits + 8)
    ids = np.empty((n_groups, 8), TOKEN_ID)
    for slot in range(8):
        byte_offset, shift = divmod(slot * bits, 8)
        ids[:, slot] = (
            np.ndarray(n_groups, "<u8", padded, byte_offset, (bits,)) >> shift
            & (1 << bits) - 1
        )
    return ids.reshape(-1)[:count]


class _TokenFileWriter:
    """Streams documents to a single file, buffering only the index and the current block."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._unwritten = np.empty(0, TOKEN_ID)
        self._block_sizes = []
        self._doc_ids = []
        self._lengths = []
        self.n_ids = 0

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        self._doc_ids.append(doc_ids)
        self._lengths.append(token_ids.lengths)
        self.n_ids += len(token_ids.values)
        self._unwritten = np.concatenate([self._unwritten, token_ids.values])
        while len(self._unwritten) > BLOCK_IDS:
            self._write_block()

    def finish(self) -> pa.Array:
        """Write the final block, index and trailer, and return the file's document ids."""
        self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        for section in (
            lengths_to_offsets(self._block_sizes),
            doc_offsets,
            doc_ids.fill_null(0).to_numpy(),
        ):
            self._stream.write(section.astype(_OFFSET).tobytes())
        self._stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        self._stream.write(
            _TRAILER.pack(
                _MAGIC, self._bits, BLOCK_IDS, len(self._block_sizes), len(doc_ids)
            )
        )
        return doc_ids

    def _write_block(self) -> None:
        self._block_sizes.append(
            self._stream.write(pack_bits(self._unwritten[:BLOCK_IDS], self._bits))
        )
        self._unwritten = self._unwritten[BLOCK_IDS:]


class TokenFile:
    """Random-access reader for an open file. Document ``i`` has id ``doc_ids[i]`` and starts at ``positions[i]``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        index_end = source.size() - _TRAILER.size
        trailer = source.read_at(_TRAILER.size, max(index_end, 0))
        if not trailer.startswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        _, self.bits, self._block_ids, n_blocks, n_documents = _TRAILER.unpack(trailer)
        n_entries = n_blocks + 1 + n_documents + 1 + n_documents
        index_size = n_entries * _OFFSET.itemsize + n_documents
        index = source.read_at(index_size, index_end - index_size)
        sections = np.split(
            np.frombuffer(index, _OFFSET, n_entries),
            [n_blocks + 1, n_entries - n_documents],
        )
        self._block_offsets, self.positions, doc_ids = sections
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=index_size - n_documents)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the required byte ranges."""
        if not 0 <= start <= stop <= self.positions[-1]:
            raise IndexError(
                f"The file holds {self.positions[-1]} ids, not those from {start} to {stop}"
            )
        parts = [np.empty(0, TOKEN_ID)]
        while start < stop:
            block, offset_in_block = divmod(start, self._block_ids)
            group, offset_in_group = divmod(offset_in_block, 8)
            count = offset_in_group + min(
                stop - start, self._block_ids - offset_in_block
            )
            packed = self._source.read_at(
                -(-count * self.bits // 8),
                self._block_offsets[block] + group * self.bits,
            )
            parts.append(unpack_bits(packed, self.bits, count)[offset_in_group:])
            start += count - offset_in_group
        return np.concatenate(parts)

    def documents(self, start: int, stop: int) -> Ragged:
        """Return the token ids of the documents at indices ``[start, stop)`` in this file."""
        offsets = self.positions[start : stop + 1]
        return Ragged(self.ids(offsets[0], offsets[-1]), offsets - offsets[0])


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for ``folder``, mapping Spark's ``s3a`` scheme to Arrow's ``s3``."""
    return FileSystem.from_uri(re.sub(r"\As3a://", "s3://", folder))


@contextmanager
def open_token_file(folder: str, file_name: str) -> Iterator[TokenFile]:
    """Open a shard listed in the manifest. Spark is not used, so ``folder`` must be a URI or an absolute path."""
    file_system, root = _resolve_filesystem(folder)
    with file_system.open_input_file(f"{root}/shards/{file_name}") as source:
        yield TokenFile(source)


def write_token_files(
    documents: DataFrame,
    encoder: SubwordEncoder,
    folder: str,
    ids_per_file: int = FILE_IDS,
) -> None:
    """Tokenize each ``text`` in full and write the token ids to a new ``folder``, sorted by ``doc_id``.

    Null or empty text is encoded as just the end id. Null document ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Documents never span files, so a file can exceed ``ids_per_file`` by up to one
    chunk. Other columns are ignored, and empty input produces an empty manifest.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)
    bits = max((encoder.vocabulary_size - 1).bit_length(), 1)
    uri = resolve_uri(documents.sparkSession, folder)

    def write_partition(chunks: Iterator[pa.RecordBatch]):
        file_system, root = _resolve_filesystem(uri)
        partition_id = TaskContext.get().partitionId()
        for file_index, first_chunk in enumerate(chunks):
            file_system.create_dir(f"{root}/shards")
            file_name = f"{partition_id:07d}-{file_index:05d}-{uuid.uuid4().hex}.ids"
            with file_system.open_output_stream(f"{root}/shards/{file_name}") as stream:
                writer = _TokenFileWriter(stream, bits)
                for chunk in chain([first_chunk], chunks):
                    writer.add(
                        chunk["doc_id"], broadcast_encoder.value.encode(chunk["text"])
                    )
                    if writer.n_ids >= ids_per_file:
                        break
                doc_ids = writer.finish()
            yield [file_name], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [writer.n_ids]

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "file_name string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
    # This unpartitioned window processes only one row per file, about a million rows for 100 TB.
    start = F.sum("n_tokens").over(Window.orderBy("file_name")) - col("n_tokens")
    map_partitions(sorted_df, write_partition, schema).withColumn(
        "start", start
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per file with its name, ``doc_id`` range, counts and global token offset ``start``."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
    uri = resolve_uri(spark, folder)

    def read_files(chunks: Iterator[pa.RecordBatch]):
        for entry in chain.from_iterable(chunk.to_pylist() for chunk in chunks):
            with open_token_file(uri, entry["file_name"]) as reader:
                bounds = run_offsets(reader.positions[:-1] // _IDS_PER_READ).tolist()
                for start, stop in zip(bounds, bounds[1:]):
                    ids, global_offsets = (
                        reader.documents(start, stop),
                        entry["start"] + reader.positions[start:stop],
                    )
                    yield reader.doc_ids[
                        start:stop
                    ], global_offsets, ids.lengths, ids.to_arrow()

    manifest_df = read_manifest(spark, folder).select("file_name", "start")
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return map_partitions(
        partitioned_df,
        read_files,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )
