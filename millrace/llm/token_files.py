"""Read and write a corpus as one entropy-coded stream of token ids, sorted by ``doc_id``.

A folder contains ``*.rans`` files and a Parquet table ``index`` with one row per segment. Each file
is a sequence of independently readable segments of whole documents. Segment layout (little-endian):

    header       "MRT1", then the document, table row and block counts (uint32 each)
    documents    doc_id and token count (int64 each)
    table        the frequency table shared by the segment's blocks (``rans.FREQUENCY``)
    checkpoints  sizes, checksum and lane states of each block (``rans.CHECKPOINT``)
    checksum     CRC-32 of all the above (uint32)
    words        the encoded block streams (uint32 each)

Each task attempt writes a uniquely named file, and only successful attempts are indexed. Executor
loss can leave an orphaned file, but never a corrupt or duplicate document.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from millrace.llm import rans
from millrace.llm.arrays import to_binary_array, lengths_to_offsets
from millrace.llm.cluster import locate, open_shared, checkpoint
from millrace.llm.corpus import Corpus, text_batches
from millrace.llm.token_ids import ENCODE_BYTES, DocumentEncoder
from millrace.operators.skew import get_shuffle_parallelism
from millrace.sources.files import SharedPath
from millrace.sources.shipping import ship_package

_MAGIC = b"MRT1"
_HEADER = struct.Struct("<4sIII")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])
_SECTIONS = (_DOCUMENT, rans.FREQUENCY, rans.CHECKPOINT)
_INDEX_SCHEMA = (
    "file string, position long, first_doc_id long, start long, n_tokens long"
)
_BUCKETS_PER_FILE = 8


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    segment_bytes: int = ENCODE_BYTES,
) -> None:
    """Encode documents and write them to a folder that does not already contain token files.

    Each segment covers about ``segment_bytes`` of text. Null or empty text encodes to just the
    end-of-document token. Rows with a null id are dropped, and rows with the same id are written
    once. Empty input produces an empty index.
    """
    target = SharedPath(docs.sparkSession, folder)
    if (target / "index").exists():
        raise FileExistsError(f"{folder} already holds token files")
    ship_package(docs.sparkSession)
    target.make_folder()
    uri = target.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = text_batches(batches, segment_bytes)
        if first_segment := next(segments, None):
            index_entries = _write_file(uri, chain([first_segment], segments), encoder)
            yield pa.RecordBatch.from_pylist(index_entries)

    corpus = Corpus.of(docs)
    partitioned = corpus.texts.repartitionByRange(
        corpus.n_buckets(_BUCKETS_PER_FILE), "doc_id"
    )
    segments = checkpoint(
        partitioned.sortWithinPartitions("doc_id").mapInArrow(
            write_partition, _INDEX_SCHEMA
        )
    )
    _with_global_offsets(segments).write.parquet(str(target / "index"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder into ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``token_ids``."""
    uri = SharedPath(spark, folder).qualified()

    def decode_partition(
        index_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment_start, segment in _open_segments(uri, index_batches):
            offsets = lengths_to_offsets(segment.documents["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": segment.documents["doc_id"],
                    "start": segment_start + offsets[:-1],
                    "n_tokens": segment.documents["n_tokens"],
                    "token_ids": to_binary_array(segment.ids(0, offsets[-1]), offsets),
                }
            )

    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return _read_index(spark, folder).mapInArrow(decode_partition, schema)


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)`` as rows of ``start`` and ``token_ids``.

    Only blocks that overlap the range are read, so training can resume anywhere in the stream.
    """
    uri = SharedPath(spark, folder).qualified()

    def decode_partition(
        index_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment_start, segment in _open_segments(uri, index_batches):
            ids = segment.ids(max(start - segment_start, 0), stop - segment_start)
            yield pa.record_batch(
                {"start": [max(start, segment_start)], "token_ids": [ids.tobytes()]}
            )

    segment_end = col("start") + col("n_tokens")
    overlaps = greatest("start", lit(start)) < least(segment_end, lit(stop))
    return (
        _read_index(spark, folder)
        .filter(overlaps)
        .mapInArrow(decode_partition, "start long, token_ids binary")
    )


def _write_file(
    folder_uri: str, segments: Iterable[pa.RecordBatch], encoder: DocumentEncoder
) -> list[dict]:
    """Write one file and return its index rows, with token offsets relative to that file."""
    file_name = f"{uuid.uuid4().hex}.rans"
    index_entries = []
    start = 0
    filesystem, path = locate(f"{folder_uri}/{file_name}")
    with filesystem.open_output_stream(path) as file:
        for batch in segments:
            ids, offsets = encoder.encode(batch["text"])
            documents = np.empty(len(batch), _DOCUMENT)
            documents["doc_id"], documents["n_tokens"] = batch["doc_id"], np.diff(
                offsets
            )
            location = {"file": file_name, "position": file.tell()}
            first_id = int(documents["doc_id"][0])
            index_entries.append(
                location
                | {"first_doc_id": first_id, "start": start, "n_tokens": len(ids)}
            )
            _write_segment(file, documents, rans.encode(ids))
            start += len(ids)
    return index_entries


def _write_segment(
    file: pa.NativeFile, documents: np.ndarray, blocks: rans.Blocks
) -> None:
    sections = (documents, blocks.table, blocks.checkpoints)
    header = _HEADER.pack(_MAGIC, *map(len, sections)) + b"".join(
        s.tobytes() for s in sections
    )
    file.write(header + _CHECKSUM.pack(zlib.crc32(header)))
    file.write(blocks.words.tobytes())


def _with_global_offsets(segments: DataFrame) -> DataFrame:
    """Make file-relative offsets global. The unpartitioned window has only one row per write task."""
    files = segments.groupBy("file").agg(
        F.min("first_doc_id").alias("first"), F.sum("n_tokens").alias("size")
    )
    file_start = F.sum("size").over(Window.orderBy("first")) - col("size")
    joined = segments.join(files.select("file", file_start.alias("earlier")), "file")
    return joined.withColumn("start", col("start") + col("earlier")).drop("earlier")


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the segment index and repartition it, as its rows are tiny but expensive to process."""
    ship_package(spark)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(
        str(SharedPath(spark, folder) / "index")
    )
    return index.repartition(get_shuffle_parallelism(spark), "start")


@dataclass(frozen=True)
class _Segment:
    """A segment of an open file, with its header parsed and validated."""

    file: pa.NativeFile
    words_position: int
    documents: np.ndarray
    table: np.ndarray
    checkpoints: np.ndarray

    @classmethod
    def at(cls, file: pa.NativeFile, position: int) -> "_Segment":
        magic, *counts = _HEADER.unpack(file.read_at(_HEADER.size, position))
        sizes = [
            count * dtype.itemsize
            for count, dtype in zip(counts, _SECTIONS, strict=True)
        ]
        *starts, end = (_HEADER.size + lengths_to_offsets(sizes)).tolist()
        if magic != _MAGIC or position + end + _CHECKSUM.size > file.size():
            raise rans.CorruptTokens("no segment begins where the index says")
        header = file.read_at(end + _CHECKSUM.size, position)
        if header[end:] != _CHECKSUM.pack(zlib.crc32(header[:end])):
            raise rans.CorruptTokens("a segment's header does not match its checksum")
        layout = zip(_SECTIONS, counts, starts, strict=True)
        return cls(
            file, position + len(header), *(np.frombuffer(header, *s) for s in layout)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids at offsets ``[start, stop)``, clamped to the end of the segment."""
        first_block = start // rans.BLOCK_TOKENS
        last_block = (stop - 1) // rans.BLOCK_TOKENS
        checkpoints = self.checkpoints[first_block : last_block + 1]
        byte_offset = (
            int(self.checkpoints["n_words"][:first_block].sum()) * rans.WORD.itemsize
        )
        n_bytes = int(checkpoints["n_words"].sum()) * rans.WORD.itemsize
        words = np.frombuffer(
            self.file.read_at(n_bytes, self.words_position + byte_offset), rans.WORD
        )
        ids = rans.decode(rans.Blocks(self.table, checkpoints, words))
        return ids[
            start
            - first_block * rans.BLOCK_TOKENS : stop
            - first_block * rans.BLOCK_TOKENS
        ]


def _open_segments(
    folder_uri: str, index_batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, _Segment]]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in index_batches):
        with open_shared(f"{folder_uri}/{entry['file']}") as file:
            yield entry["start"], _Segment.at(file, entry["position"])
