"""Packing of documents into training sequences of several context sizes.

Every document is encoded and cut into full windows of the longest context; what is left of it is
routed to the smallest context that holds it. Each tier is packed on its own, long tiers fill
their gaps with pieces from shorter ones, and the sequences are dealt to step groups of equal
token counts. Packing happens where a document is read, so no token is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.llm.token_ids import Encoder, text_batches, tokenizer_json

CONTEXTS = (2048, 1024, 512, 256, 128, 64, 32, 16)
STEP_TOKENS = 1 << 19
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, context long, step_group long"


class _Packer:
    """Sequences of one task. Waiting pieces are few: a tier is packed as soon as it fills one."""

    def __init__(self, contexts: tuple[int, ...], task: int):
        self.contexts, self.task = sorted(contexts, reverse=True), task
        self.tiers = {c: deque() for c in self.contexts}
        self.waiting = dict.fromkeys(self.contexts, 0)
        self.made = self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        at, longest = 0, self.contexts[0]
        while at < len(ids):
            piece = (doc, at, ids[at : at + longest], len(ids))
            size = len(piece[2])
            tier = min(c for c in self.contexts if c >= size)
            self.tiers[tier].append(piece)
            self.waiting[tier] += size
            at += size
            while self.waiting[tier] >= tier:
                self.fill(tier)

    def fill(self, context: int) -> None:
        """Write one full sequence: the tier's pieces, then shorter tiers' whole ones, then a cut."""
        space, pieces = context, []
        own = self.tiers[context]
        while own and len(own[0][2]) <= space:
            space -= self.take(context, space, pieces)
        for tier in self.contexts:
            while tier < context and self.tiers[tier] and len(self.tiers[tier][0][2]) <= space:
                space -= self.take(tier, space, pieces)
        for tier in reversed(self.contexts):
            while space and self.tiers[tier]:
                space -= self.take(tier, space, pieces)
        self.write(context, pieces)

    def take(self, tier: int, space: int, pieces: list) -> int:
        """Move the tier's next piece into the sequence, as much of it as fits."""
        doc, start, ids, total = self.tiers[tier].popleft()
        if len(ids) > space:
            self.tiers[tier].appendleft((doc, start + space, ids[space:], total))
        pieces.append((doc, start, ids[:space], total))
        self.waiting[tier] -= len(pieces[-1][2])
        return len(pieces[-1][2])

    def write(self, context: int, pieces: list) -> None:
        name, at = self.task << 32 | self.made, 0
        group = self.task << 32 | self.tokens // STEP_TOKENS
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), crc32(ids.astype("<u4").tobytes()), total, name, at, context, group))
            at += len(ids)
        self.made += 1
        self.tokens += at

    def finish(self) -> None:
        """Pack what waits: longest contexts first, so that only the last sequence is padded."""
        for context in self.contexts:
            while sum(self.waiting.values()) >= context:
                self.fill(context)
        if any(self.waiting.values()):
            self.fill(self.contexts[0])

    def batch(self) -> pa.RecordBatch:
        names = [c.split()[0] for c in PIECES.split(", ")]
        columns = list(zip(*self.rows, strict=True)) or [()] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer: str | None = None,
    end_id: int = 1,
    contexts: tuple[int, ...] = CONTEXTS,
) -> DataFrame:
    """One row for each piece of a document in a sequence.

    id_column; start: the document's ids before the piece; length; ids_crc32: of its ids as
    little-endian unsigned 32-bit integers; doc_tokens: the document's ids with the `end_id` that
    follows each document; sequence_id and offset: where it stands; context: the sequence's
    size; step_group: sequences of about STEP_TOKENS ids that a training step can take together.

    Sequences are full except for the last of each task. Null and empty texts are an `end_id`
    alone. Rows are packed one by one, so repeated ids and null ids keep their rows. `tokenizer`
    is a file or folder and defaults to $TOKENIZER_DIR. Other columns are ignored.
    """
    settings = tokenizer_json(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(settings), _Packer(contexts, TaskContext.get().partitionId())
        end = np.array([end_id], np.uint32)
        for batch in text_batches(batches):
            ids, at = encoder.encode(batch.column(1))
            for doc, a, b in zip(batch.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                packer.add(doc, np.concatenate([ids[a:b], end]))
            yield packer.batch()
        packer.finish()
        yield packer.batch()

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return rows.mapInArrow(run, PIECES).withColumnRenamed("id", id_column)
