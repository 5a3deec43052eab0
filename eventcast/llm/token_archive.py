"""Token ids of a corpus as files that give access to single short documents.

An archive holds blocks of documents in ascending order of their ids. A block has each document's
id array compressed on its own with zstandard, and an index of where each begins, so reading one
document decompresses that document only. All share one dictionary, trained on serialised id
arrays, without which short arrays would hardly shrink; each block names it by its hash. Blocks
are rows of Parquet files, which any file system that Spark writes to can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventcast.llm.token_ids import Encoder, id_type, text_batches, tokenizer_json

SAMPLE_DOCS = 1000
SAMPLE_IDS = 8192
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 4 << 20
BLOCKS = "part int, block int, dictionary string, width int, first_id long, last_id long, tokens long, ids array<long>, n_tokens array<long>, frames array<long>, payload binary"


def _train(docs: DataFrame, settings: str, end_id: int, kind: np.dtype) -> bytes:
    """Dictionary from about SAMPLE_DOCS documents, chosen by a hash of the id; empty if they are too few."""
    import zstandard

    share = SAMPLE_DOCS / max(docs.select("id").count(), 1)
    picked = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) <= share * (1 << 40))
    rows = picked.select(F.substring("text", 1, 8 * SAMPLE_IDS).alias("text")).limit(2 * SAMPLE_DOCS)  # repeated ids may be picked together
    ids, at = Encoder(settings).encode(pa.array([r["text"] for r in rows.collect()], pa.string()))
    samples = [np.append(ids[a:b], end_id).astype(kind).tobytes()[: SAMPLE_IDS * kind.itemsize] for a, b in zip(at[:-1], at[1:], strict=True)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes):
    import zstandard

    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_archive(
    docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, end_id: int = 2
) -> None:
    """Write the ids of every text, each followed by `end_id`, to a new archive at `path`.

    Null and empty texts are an `end_id` alone. Rows that repeat an id are all kept, side by side;
    rows without an id come first.
    """
    import zstandard

    settings = tokenizer_json(tokenizer)
    kind = id_type(settings)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    dictionary = _train(docs, settings, end_id, kind)
    name = sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(settings), TaskContext.get().partitionId()
        compress = zstandard.ZstdCompressor(level=3, **_compressor(dictionary)).compress
        block, ids, sizes, frames, filled = 0, [], [], [], 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, frames)]).tolist()
            known = [i for i in ids if i is not None]
            values = (part, block, name, kind.itemsize, min(known, default=None), max(known, default=None), sum(sizes), ids, sizes, ends, b"".join(frames))
            types = (pa.int32(), pa.int32(), pa.string(), pa.int32(), *[pa.int64()] * 3, *[pa.list_(pa.int64())] * 3, pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], [c.split()[0] for c in BLOCKS.split(", ")])

        for batch in text_batches(batches):
            found, at = encoder.encode(batch.column(1))
            for doc, a, b in zip(batch.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                frames.append(compress(np.append(found[a:b], end_id).astype(kind).tobytes()))
                ids.append(doc)
                sizes.append(b - a + 1)
                filled += len(frames[-1])
                if filled >= BLOCK_BYTES:
                    yield row()
                    block, ids, sizes, frames, filled = block + 1, [], [], [], 0
        if ids:
            yield row()

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "id").sortWithinPartitions("id")
    ordered.mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, bytes binary").write.parquet(f"{path}/dictionary")


def _frames(blocks: DataFrame, dictionary: bytes, schema: str, wanted: frozenset[int] | None, row) -> DataFrame:
    """row(id, start, ids) for the documents of the blocks; only wanted ones are decompressed."""
    import zstandard

    name, columns = sha256(dictionary).hexdigest(), [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(**_compressor(dictionary)).decompress
        for batch in batches:
            for k in range(batch.num_rows):
                block = {c: batch.column(c)[k] for c in batch.schema.names}
                if block["dictionary"].as_py() != name:
                    raise ValueError("the block was written with another dictionary")
                payload, frames = memoryview(block["payload"].as_buffer()), block["frames"].as_py()
                start, rows, kind = block["start"].as_py(), [], f"<u{block['width']}"
                for i, (doc, size) in enumerate(zip(block["ids"].as_py(), block["n_tokens"].as_py(), strict=True)):
                    if wanted is None or doc in wanted:
                        rows.append(row(doc, start, np.frombuffer(decompress(payload[frames[i] : frames[i + 1]]), kind)))
                    start += size
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(columns, r, strict=True)) for r in rows])

    return blocks.mapInArrow(run, schema)


def _open(spark: SparkSession, path: str) -> tuple[DataFrame, bytes]:
    """The archive's blocks with the number of ids before each, and its dictionary."""
    blocks = spark.read.parquet(f"{path}/blocks")
    own = Window.partitionBy("part").orderBy("block")
    before = F.coalesce(F.sum("tokens").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    index = blocks.select("part", "block", "tokens").withColumn("before", before)
    # one row for each writing task
    parts = index.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = index.join(parts.select("part", earlier.alias("earlier")), "part").select("part", "block", (F.col("before") + F.col("earlier")).alias("start"))
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["bytes"])
    return blocks.join(starts, ["part", "block"]), dictionary


def read_digests(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """For every document: id_column, start (ids of all documents before it), n_tokens, and
    ids_crc32 over its ids as little-endian unsigned 32-bit integers."""
    blocks, dictionary = _open(spark, path)
    schema = "id long, start long, n_tokens long, ids_crc32 long"
    return _frames(blocks, dictionary, schema, None, lambda doc, start, ids: (doc, start, len(ids), crc32(ids.astype("<u4").tobytes()))).withColumnRenamed("id", id_column)


def read_documents(spark: SparkSession, path: str, ids: list[int], id_column: str = "doc_id") -> DataFrame:
    """id_column and token_ids of the given documents; other documents' frames stay compressed."""
    blocks, dictionary = _open(spark, path)
    wanted = frozenset(ids)
    near = blocks.where(F.exists(F.array(*map(F.lit, wanted)), lambda i: i.between(F.col("first_id"), F.col("last_id")))) if wanted else blocks.limit(0)
    return _frames(near, dictionary, "id long, token_ids array<long>", wanted, lambda doc, _, found: (doc, found.tolist())).withColumnRenamed("id", id_column)
