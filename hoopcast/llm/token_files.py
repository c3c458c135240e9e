"""Token files: flat unsigned ids with 64-bit document offsets, for memory-mapped training.

``write`` makes one shard per partition of ascending ``doc_id``:

* ``*.bin``: the ids of all its documents in turn, 16 bits each if the
  vocabulary allows, else 32, little-endian;
* ``*.idx``: int64 offsets of its documents in ids, one more than documents;
* ``*.doc``: int64 document ids (documents without one come first).

The manifest names each shard's files and its base, the ids of all shards
before it: a prefix sum over shard sizes, so no task needs another's data.
The files belong to the attempt that the manifest took its row from; what a
lost or repeated attempt has left is never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast.llm import frames, wordpieces

SHARD = "shard int, stem string, id_bytes int, documents long, unnamed long, tokens long"


def write(docs: DataFrame, folder: str, vocabulary: str, spaces: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files under ``folder``; returns the manifest.

    Null texts are empty, and each document ends with ``end_id``.  Documents
    that repeat a ``doc_id`` stay apart, ordered by a hash of the text, which
    also splits one very frequent ``doc_id`` over shards.  ``folder`` is a URI
    that executors share.  No documents give an empty manifest.
    """
    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = wordpieces.encoder(vocabulary, spaces)
        top = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        dtype = np.dtype("<u2" if top <= 1 << 16 else "<u4")
        number, sizes, ids, unnamed = TaskContext.get().partitionId(), [0], [], 0
        stem = f"{folder}/tokens-{number:06d}-{uuid.uuid4().hex[:8]}"
        store, path = fs.FileSystem.from_uri(stem)
        out = None
        for batch in batches:
            for start, texts in frames.texts(batch):
                out = out or store.open_output_stream(f"{path}.bin")
                for text in texts:
                    own = np.append(np.frombuffer(encoder.encode(text), "<u4"), end_id)
                    sizes.append(len(own))
                    out.write(own.astype(dtype).tobytes())
            column = batch.column(0)
            unnamed += column.null_count
            ids.append(column.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
        if out:
            out.close()
            offsets = np.cumsum(sizes, dtype="<i8")
            for end, values in (("idx", offsets), ("doc", np.concatenate(ids))):
                with store.open_output_stream(f"{path}.{end}") as part:
                    part.write(values.tobytes())
            yield pa.RecordBatch.from_pylist([dict(
                shard=number, stem=stem, id_bytes=dtype.itemsize, documents=len(offsets) - 1, unnamed=unnamed,
                tokens=int(offsets[-1]))], schema=SHARD_TYPE)

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    shards = frames.saved(ordered.mapInArrow(shard, SHARD), f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return frames.saved(shards.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))),
                        f"{folder}/manifest")


SHARD_TYPE = pa.schema([("shard", pa.int32()), ("stem", pa.string()), ("id_bytes", pa.int32()),
                        ("documents", pa.int64()), ("unnamed", pa.int64()), ("tokens", pa.int64())])


def mapped(uri: str, dtype: str) -> np.ndarray:
    """The values of a flat file, memory-mapped where its store is mounted."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the token files under ``folder``, read back from them.

    doc_id, start (ids of all documents before it), n_tokens, and ids_crc32,
    the checksum of its ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                ids = mapped(f"{s['stem']}.bin", f"<u{s['id_bytes']}")
                offsets, names = mapped(f"{s['stem']}.idx", "<i8"), mapped(f"{s['stem']}.doc", "<i8")
                for a in range(0, s["documents"], 10_000):
                    b = min(a + 10_000, s["documents"])
                    sums = [zlib.crc32(ids[offsets[i]:offsets[i + 1]].astype("<u4")) for i in range(a, b)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names[a:b], pa.int64(), mask=np.arange(a, b) < s["unnamed"]),
                        pa.array(offsets[a:b] + s["base"]), pa.array(np.diff(offsets[a:b + 1])),
                        pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    shards = max(1, manifest.count())
    place = F.pmod(F.col("shard"), F.lit(shards))
    return (manifest.repartitionById(shards, place)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
