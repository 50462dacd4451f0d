"""Token ids in Arrow files of equal-length sequences.

A folder of token files holds one long run of ids, documents in ascending ``doc_id``
order, each followed by an end id.  Every file is in Arrow's random-access stream format
and has two fixed-size-list columns: ``tokens`` and ``mask`` (true for an id, false
for padding, which only the end of a file has).  As all sequences have the same length,
a reader maps a file into memory and takes sequence ``i`` without copying or parsing.
An index table beside them tells which documents a file holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestar.llm.encoding import encoder

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 512
INDEX_SCHEMA = "file_no int, file string, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store and the path within it; a path without a scheme or with ``file:`` is local."""
    local = re.sub(r"^file:/*", "/", path)
    return (fs.LocalFileSystem(), local) if "://" not in local else fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Writes ids to one token file, a record batch at a time."""

    def __init__(self, path: str, id_type: pa.DataType, length: int):
        self.schema = pa.schema([("tokens", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.length, self.waiting, self.n_waiting = length, [], 0
        store, name = file_system(path)
        self.stream = store.open_output_stream(name)
        self.file = pa.ipc.new_file(self.stream, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.n_waiting // self.length * self.length)

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        padded = np.zeros(-(-n // self.length) * self.length, self.schema.field("tokens").type.value_type.to_pandas_dtype())
        padded[:n] = ids[:n]
        columns = [pa.array(padded), pa.array(np.arange(len(padded)) < n)]
        self.file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], schema=self.schema))
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        if self.n_waiting:
            self._write(self.n_waiting)
        self.file.close()
        self.stream.close()


class TokenFile:
    """Random access to the sequences of one token file; a local file is mapped, not read."""

    def __init__(self, path: str):
        store, name = file_system(path)
        source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
        self.file = pa.ipc.open_file(source)
        self.per_batch = self.file.get_batch(0).num_rows if self.file.num_record_batches else 1

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of sequence ``i``."""
        batch, row = self.file.get_batch(i // self.per_batch), i % self.per_batch
        return (batch.column("tokens")[row].values.to_numpy(),
                batch.column("mask")[row].values.to_numpy(zero_copy_only=False))

    def runs(self) -> Iterator[np.ndarray]:
        """All ids in order, without padding, a record batch at a time."""
        for k in range(self.file.num_record_batches):
            batch = self.file.get_batch(k)
            yield batch.column("tokens").flatten().to_numpy()[:batch.column("mask").flatten().true_count]


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode every text of ``docs`` and write the ids to new token files in ``folder``.

    Reads ``doc_id`` and ``text``; a null or empty text leaves its end id alone, a null
    ``doc_id`` comes first, and rows that share an id are ordered by text.  Returns
    the index table, which is stored as ``folder``/index.  ``folder`` must be shared by the cluster.
    A task that runs twice writes a second file that the index doesn't name.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, doc_ids, lengths = None, [], []
        task = TaskContext.get()
        path = f"{folder}/tokens-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = encoder(vocabulary)
            id_type = pa.uint16() if max(tokens.size, end_id + 1) <= 1 << 16 else pa.uint32()
            writer = writer or SequenceWriter(path, id_type, length)
            ids = tokens.encode(batch.column("text"))
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            writer.add(np.insert(flat, ends[1:], end_id).astype(id_type.to_pandas_dtype()))
            doc_ids.append(batch.column("doc_id").cast(pa.int64()))
            lengths.append(np.diff(ends) + 1)
        if writer:
            writer.close()
            n = np.concatenate(lengths).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([task.partitionId()], pa.int32()), pa.array([path]), pa.array([n.sum()], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), pa.concat_arrays(doc_ids)),
                 pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), pa.array(n))],
                ["file_no", "file", "n_tokens", "doc_ids", "lengths"])

    file_system(folder)[0].create_dir(file_system(folder)[1], recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """The documents of a folder of token files, read back from the files.

    Returns doc_id, start (ids of all documents before it) and token_ids (little-endian
    unsigned 32-bit ids, the end id included).
    """
    # One number per file: the ids in all files before it.
    sizes = sorted((r["file_no"], r["n_tokens"]) for r in index.select("file_no", "n_tokens").collect())
    first = dict(zip([k for k, _ in sizes], np.cumsum([0, *(n for _, n in sizes)]).tolist(), strict=False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids = batch.column("doc_ids")[row].values
                ends = np.cumsum(batch.column("lengths")[row].values.to_numpy())
                start, done, left = first[batch.column("file_no")[row].as_py()], 0, np.zeros(0, "<u4")
                before = 0
                for run in TokenFile(batch.column("file")[row].as_py()).runs():
                    left = np.concatenate([left, run.astype("<u4")])
                    upto = int(np.searchsorted(ends, before + len(left), side="right"))
                    if upto == done:
                        continue
                    cuts = np.concatenate([[before], ends[done:upto]])
                    at = (cuts - before) * 4
                    token_ids = pa.Array.from_buffers(
                        pa.binary(), upto - done, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(left.tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.slice(done, upto - done), pa.array(cuts[:-1] + start), token_ids],
                        ["doc_id", "start", "token_ids"])
                    left, before, done = left[int(cuts[-1]) - before:], int(cuts[-1]), upto

    return (index.repartition(max(1, len(sizes)), "file_no")
            .mapInArrow(read, "doc_id bigint, start bigint, token_ids binary"))
