"""Language-model scores of whole texts by online context mixing.

A text is a row of words and an end mark. Each is coded as a class: a word that the text already
holds, a word by the magnitude of its count in the texts learned from, or an unknown word. Bit
predictors over hashed contexts give the class its probability (see bit_mixing). A known word then
follows by its code, eight bits of its hash. Three predictors are mixed for every bit: the counts of
the class, or of the text so far for a word that it holds; what followed the last word; and what
followed the last two. Words of one class and code share its probability by their counts. An unknown
word is spelled, letter by letter, by predictors over hashed contexts.

Word counts cover all texts learned from, and each chunk of texts gets back the counts of its own
words only. Predictors of classes, codes and letters have tables of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventcast.llm.bit_mixing import cost_of_inputs, count_bits, hashed, log_odds, mixed_cost
from eventcast.llm.shingles import hash_powers, row_chunks, span_hashes, string_buffers, word_spans
from eventcast.llm.token_ids import text_batches
from eventcast.sources.storage import work_dir

CHUNK_BYTES = 8 << 20
PIECE = 1 << 18
CLASS_BITS, LETTER_BITS = 5, 8
CLASS_SLOTS, LETTER_SLOTS = 1 << 18, 1 << 20
REPEATED, UNKNOWN = 31, 0
CODE_BITS, FOLLOWED_BITS = 8, 11
CODES, FOLLOWED = 1 << CODE_BITS, 1 << FOLLOWED_BITS
# what followed a word counts fully only where it was seen more often than this
DOUBT = 4.0
CODE_WEIGHTS = [1.0, 0.4, 0.4]
SURE = 8.0
END = 0x5EED
BLOCKS = 64
COUNTED = "chunk long, place int, word long, n long, spelling binary, texts binary, tokens binary, letters binary"
# one text of a chunk; arrays of it travel as bytes, as Spark is slow to send many rows with list columns
TEXT = np.dtype([("id", "<i8"), ("has_id", "?"), ("learn", "?"), ("length", "<i4")])
PIECES = (
    "ids array<long>, learn array<boolean>, lengths array<int>, known array<int>, base array<double>, fixed array<double>, "
    "classes binary, lesson binary, words binary, spelled binary, spelled_lengths array<int>"
)


def _arrow_fields(schema: str) -> list[tuple[str, pa.DataType]]:
    """Arrow fields of a schema of plain columns and arrays of them."""
    plain = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = (field.split(" ") for field in schema.split(", "))
    return [(name, plain[kind] if kind in plain else pa.list_(plain[kind[6:-1]])) for name, kind in fields]


def _planes(places: np.ndarray) -> bytes:
    """32-bit places with all lowest bytes first, then the next ones."""
    return places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unplaned(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _letter_contexts(text: np.ndarray) -> np.ndarray:
    """The last one to five letters of a word, which ends with a space."""
    fresh = np.concatenate([[True], text[:-1] == 0x20])[: len(text)]
    place = np.arange(len(text)) - np.maximum.accumulate(np.where(fresh, np.arange(len(text)), 0))
    last = [np.where(place >= k, np.roll(text, k), 0) for k in range(1, 6)]
    return np.stack([hashed(k, *last[:k]) for k in range(1, 6)])


def _class_contexts(classes: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The last class; the last two; the last word; the last class and how far the text is."""
    place = np.arange(len(classes)) - np.repeat(starts[:-1], np.diff(starts))
    last, before = (np.where(place >= k, np.roll(classes, k), 99) for k in (1, 2))
    word = np.where(place >= 1, np.roll(words, 1), 0)
    far = np.frexp(place + 1.0)[1]
    return np.stack([hashed(6, last), hashed(7, last, before), hashed(8, word), hashed(9, last, far)])


def _code_contexts(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows of the table of codes: one for the last word, one for the last two."""
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    last, before = (np.where(place >= k, np.roll(words, k), 0) for k in (1, 2))
    rows = np.stack([hashed(10, last), hashed(11, last, before)]) >> np.uint32(32 - FOLLOWED_BITS)
    return rows.astype(np.int64) + [[0], [FOLLOWED]]


def _branches(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of code counts and each start of a code: how often a zero and a one came next.

    A start is numbered by its bits after a leading one.
    """
    nodes = np.zeros((len(counts), 2 * CODES))
    nodes[:, CODES:] = counts
    for b in reversed(range(CODE_BITS)):
        nodes[:, 1 << b : 2 << b] = nodes[:, 2 << b : 4 << b].reshape(len(counts), -1, 2).sum(2)
    return nodes[:, ::2], nodes[:, 1::2]


def _sure_odds(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Log odds of exact counts, also where one of them is nought."""
    return np.clip(np.log((one + 1e-6) / (zero + 1e-6)), -SURE, SURE).astype(np.float32)


def _followed_odds(counts: np.ndarray) -> np.ndarray:
    """By how much the words before change the log odds of each bit of a code."""
    counts = counts.reshape(-1, CODES)
    zero, one = _branches(counts)
    usual_zero, usual_one = _branches(counts[:FOLLOWED].sum(0, keepdims=True) + 0.5)
    chance = usual_one / np.maximum(usual_zero + usual_one, 1)
    chance[:, 0] = 0.5
    return np.log((one / chance + DOUBT) / (zero / (1 - chance) + DOUBT)).astype(np.float32)


def _earlier(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """How many earlier words of the same text have the same key; texts stand one after the other."""
    order = np.argsort(keys, kind="stable")
    keys, doc, place = keys[order], doc[order], np.arange(len(keys), dtype=np.int32)
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    found = np.empty(len(keys), np.int32)
    found[order] = place - np.maximum.accumulate(place * fresh)
    return found


def _code_cost(classes: np.ndarray, words: np.ndarray, starts: np.ndarray, class_odds: np.ndarray, followed: np.ndarray) -> np.ndarray:
    """Bits that the codes of each text's known words cost."""
    codes, doc = (words % CODES).astype(np.uint8), np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
    known = np.flatnonzero(classes != UNKNOWN)
    again = np.flatnonzero(classes[known] == REPEATED)
    held, code, kind = known[again], codes[known].astype(np.int32), classes[known].astype(np.int32) * CODES
    counts = np.empty((CODE_BITS, len(known)), np.float32)
    same = held - starts[doc[held]]
    for b in range(CODE_BITS):
        before, same = same, _earlier(codes >> (CODE_BITS - 1 - b), doc)[held]
        counts[b] = np.take(class_odds, kind + (1 << b | code >> (CODE_BITS - b)))
        counts[b, again] = np.where(code[again] >> (CODE_BITS - 1 - b) & 1, 1, -1) * _sure_odds(before - same, same)
    contexts = _code_contexts(words, starts)[:, known] * CODES

    def inputs(at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows, own = np.take(contexts, at, 1), code[at]
        for b in range(CODE_BITS):
            given = np.empty((1 + len(rows), len(at)), np.float32)
            given[0], given[1:] = np.take(counts[b], at), np.take(followed, rows + (1 << b | own >> (CODE_BITS - b)))
            yield given, own >> (CODE_BITS - 1 - b) & 1

    return cost_of_inputs(inputs, np.searchsorted(known, starts), CODE_WEIGHTS)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes; start, end and hash of every word; and how many words each text has."""
    raw, bounds = string_buffers(texts)
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    starts, ends = word_spans(raw, bounds)
    chunks = list(row_chunks(bounds))
    powers, inverses = hash_powers(bounds, chunks)
    hashes = np.zeros(len(starts), np.uint64)
    for first, last in chunks:
        a, b = np.searchsorted(starts, [bounds[first], bounds[last]])
        low = bounds[first]
        hashes[a:b] = span_hashes(raw[low : bounds[last]], starts[a:b] - low, ends[a:b] - low, powers, inverses)
    return raw, starts, ends, hashes.view(np.int64), np.diff(np.searchsorted(starts, bounds))


def _gathered(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes in a row, each followed by a space, and the first byte of each."""
    lengths = ends - starts + 1
    first = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(first[-1]) + np.repeat(starts - first[:-1], lengths)
    text = raw[np.minimum(places, max(len(raw) - 1, 0))] if len(raw) else np.zeros(0, np.uint8)
    text[first[1:] - 1] = 0x20
    return text, first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk's texts, one for each of its distinct words, and one with letter counts.

    Words that the chunk holds only in texts not learned from bring their spelling. Letters are
    learned from words that occur once in the chunk's other texts, as these resemble unknown ones.
    """
    schema = pa.schema(_arrow_fields(COUNTED))
    letters = np.zeros(2 * LETTER_SLOTS, np.int64)
    for at, batch in enumerate(text_batches(batches, size=CHUNK_BYTES)):
        chunk = TaskContext.get().partitionId() << 32 | at
        raw, starts, ends, hashes, lengths = _words(batch.column(1))
        learn = np.array(batch.column(2).fill_null(False))
        words, first, tokens = np.unique(hashes, return_index=True, return_inverse=True)
        # frequent words get small places, which compress well
        order = np.argsort(-np.bincount(tokens, minlength=len(words)), kind="stable")
        tokens, words, first = np.argsort(order)[tokens], words[order], first[order]
        n = np.bincount(tokens[np.repeat(learn, lengths)], minlength=len(words))
        once, new = first[n == 1], first[n == 0]
        text, _ = _gathered(raw, starts[once], ends[once])
        letters += count_bits(_letter_contexts(text), text, LETTER_BITS, LETTER_SLOTS)
        text, edges = _gathered(raw, starts[new], ends[new])
        spelling = np.full(len(words), None, object)
        spelling[n == 0] = [text[a:b].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        texts = np.zeros(len(lengths), TEXT)
        texts["id"], texts["has_id"] = np.array(batch.column(0).fill_null(0)), np.array(batch.column(0).is_valid())
        texts["learn"], texts["length"] = learn, lengths
        yield pa.RecordBatch.from_pylist([{"chunk": chunk, "texts": texts.tobytes(), "tokens": _planes(tokens)}], schema)
        places = np.arange(len(words) + 1, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(places), chunk)), pa.array(places), pa.array(np.append(words, END)), pa.array(np.append(n, learn.sum())),
                pa.array([*spelling, None], pa.binary()), *(pa.nulls(len(places), pa.binary()) for _ in range(3)),
            ],
            schema=schema,
        )
    yield pa.RecordBatch.from_pylist([{"letters": _planes(letters)}], schema)


def _magnitude(count: np.ndarray) -> np.ndarray:
    """Class of a word that occurs `count` times."""
    return np.minimum(np.frexp(count.astype(np.float64))[1], REPEATED - 1).astype(np.uint8)


def _classify(total: int, distinct: int, shares: np.ndarray):
    """Give a chunk's texts the classes of their words, in pieces of about PIECE tokens.

    The lesson is the same for texts learned from, as if the text itself had not been counted.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        head = int(np.flatnonzero(np.array(table.column("tokens").is_valid()))[0])
        texts = np.frombuffer(table.column("texts")[head].as_py(), TEXT)
        ids = [i if held else None for i, held in zip(texts["id"].tolist(), texts["has_id"].tolist(), strict=True)]
        words = table.filter(table.column("tokens").is_null()).sort_by("place")
        count, word = words.column("c").to_numpy(), words.column("word").to_numpy()
        spelling = words.column("spelling")
        tokens = _unplaned(table.column("tokens")[head].as_py())
        # one end mark for each text
        starts = np.concatenate([[0], np.cumsum(texts["length"], dtype=np.int64)])
        tokens = np.insert(tokens, starts[1:], len(count) - 1).astype(np.int64)
        starts += np.arange(len(starts))
        base = np.log10((count + 0.5) / (total + 0.5 * (distinct + 1)))
        rows, first = [], 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + PIECE, "right")) - 1)
            edges = starts[first : last + 1] - starts[first]
            own = tokens[starts[first] : starts[last]]
            doc = np.repeat(np.arange(last - first), np.diff(edges))
            order = np.argsort(doc * len(count) + own, kind="stable")
            fresh = np.ones(len(own), bool)
            fresh[1:] = (own[order][1:] != own[order][:-1]) | (doc[order][1:] != doc[order][:-1])
            group = np.cumsum(fresh) - 1
            earlier, held = np.empty((2, len(own)), np.int64)
            earlier[order] = np.arange(len(own)) - np.flatnonzero(fresh)[group]
            held[order] = np.bincount(group)[group]
            c = count[own]
            kind = np.where(earlier > 0, REPEATED, _magnitude(c))
            lesson = np.where(earlier > 0, REPEATED, _magnitude(np.maximum(c - held, 0)))
            # the code is predicted from the words before; what is left is the choice among words of that code
            code = (word[own] % CODES).astype(np.uint8)
            share = np.where(earlier > 0, earlier / np.maximum(_earlier(code, doc), 1), np.maximum(c, 1) / np.maximum(shares[kind, code], 1))
            share[kind == UNKNOWN] = 1.0
            spelled = [(d, spelling[w].as_py() or b" ") for d, w in zip(doc[kind == UNKNOWN].tolist(), own[kind == UNKNOWN].tolist(), strict=True)]
            sizes = np.bincount([d for d, _ in spelled], [len(s) for _, s in spelled], last - first).astype(int)
            taught = np.repeat(texts["learn"][first:last], np.diff(edges))
            rows.append(
                {
                    "ids": ids[first:last], "learn": texts["learn"][first:last].tolist(), "lengths": np.diff(edges).tolist(),
                    "known": np.bincount(doc, c > 0, last - first).astype(int).tolist(),
                    "base": np.bincount(doc, base[own], last - first).tolist(),
                    "fixed": np.bincount(doc, -np.log2(share), last - first).tolist(),
                    "classes": kind.astype(np.uint8).tobytes(), "lesson": lesson[taught].astype(np.uint8).tobytes(),
                    "words": word[own].astype("<u2").tobytes(), "spelled": b"".join(s for _, s in spelled), "spelled_lengths": sizes.tolist(),
                }
            )
            first = last
        return pa.Table.from_pylist(rows, pa.schema(_arrow_fields(PIECES)))

    return run


def _lessons(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Classes, words and bounds of the texts learned from."""
    for at in range(len(batch)):
        learn, lengths, lesson, words = (batch.column(c)[at].as_py() for c in ("learn", "lengths", "lesson", "words"))
        if lesson:
            taught = np.repeat(learn, lengths)
            classes, starts = np.frombuffer(lesson, np.uint8), np.concatenate([[0], np.cumsum(np.array(lengths)[np.array(learn)])])
            yield classes, np.frombuffer(words, "<u2")[taught], starts


def _blocks(counts: np.ndarray) -> pa.RecordBatch:
    parts = counts.reshape(BLOCKS, -1)
    return pa.RecordBatch.from_arrays([pa.array(np.arange(BLOCKS, dtype=np.int32)), pa.array([_planes(p) for p in parts], pa.binary())], ["block", "counts"])


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for letters in batch.column("letters"):
            yield _blocks(_unplaned(letters.as_py()))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the bits of classes, then of the codes that followed the words before."""
    total, followed = np.zeros(2 * CLASS_SLOTS, np.int64), np.zeros(2 * FOLLOWED * CODES, np.int64)
    for batch in batches:
        for classes, words, starts in _lessons(batch):
            total += count_bits(_class_contexts(classes, words, starts), classes, CLASS_BITS, CLASS_SLOTS)
            seen = (_code_contexts(words, starts) * CODES + words % CODES)[:, classes != UNKNOWN]
            followed += np.bincount(seen.ravel(), minlength=len(followed))
    yield _blocks(np.concatenate([total, followed]))


def _summed(blocks: DataFrame, size: int) -> np.ndarray:
    """Sum of all tables of `size` counts; its size does not depend on the input."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(_unplaned(x.as_py()).astype("<i8") for x in table.column("counts"))
        return pa.table({"block": table.column("block")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    found = {r["block"]: np.frombuffer(r["counts"], "<i8") for r in blocks.groupBy("block").applyInArrow(add, "block int, counts binary").collect()}
    return np.concatenate([found[b] for b in range(BLOCKS)]) if found else np.zeros(size, np.int64)


def _score(class_odds: np.ndarray, letter_odds: np.ndarray, share_odds: np.ndarray, followed: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                starts = np.concatenate([[0], np.cumsum(row["lengths"])])
                classes, words = np.frombuffer(row["classes"], np.uint8), np.frombuffer(row["words"], "<u2")
                bits = mixed_cost(_class_contexts(classes, words, starts), classes, CLASS_BITS, starts, class_odds)
                bits += _code_cost(classes, words, starts, share_odds, followed)
                text, edges = np.frombuffer(row["spelled"], np.uint8), np.concatenate([[0], np.cumsum(row["spelled_lengths"])])
                if len(text):
                    bits += mixed_cost(_letter_contexts(text), text, LETTER_BITS, edges, letter_odds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(row["known"], pa.int64()), pa.array(row["base"]), pa.array(bits + np.array(row["fixed"]))],
                    ["id", "n_tokens", "n_known", "base_score", "bits"],
                )

    return run


def _class_totals(spark: SparkSession, counted: DataFrame) -> tuple[int, int, np.ndarray]:
    """Tokens and distinct words learned from, and the tokens of each class and code."""
    magnitude = F.least(F.length(F.bin("c")), F.lit(REPEATED - 1))
    rows = counted.where("leads").groupBy(magnitude.alias("class"), (F.col("word") % CODES).alias("code")).agg(F.sum("c").alias("n"), F.count("*").alias("words")).collect()
    shares = np.zeros((REPEATED + 1, CODES))
    for r in rows:
        shares[r["class"], r["code"]] = r["n"]
    return sum(r["n"] for r in rows), sum(r["words"] for r in rows), shares


def score_texts(docs: DataFrame, learn: str | Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: id_column, n_tokens, n_known, train_tokens, base_score, score, bits.

    The model learns from the rows for which `learn` holds (a null does not). Tokens are the words,
    runs of characters other than space and U+0009..U+000D with A-Z lower-cased, and an end mark,
    so that a null or empty text has one. score is the log10 of the probability that the model
    gives the tokens, bits the same as a code length. base_score is the log10 of the product of
    their smoothed relative counts. n_known counts tokens that the texts learned from hold,
    train_tokens all of theirs. Rows that repeat an id, or have none, are scored one by one. Other
    columns are ignored.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "lm_score")
    condition = F.expr(learn) if isinstance(learn, str) else learn
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), condition.alias("learn"))
    rows.mapInArrow(_count_words, COUNTED).write.option("compression", "zstd").parquet(f"{path}/chunks")
    chunks = spark.read.schema(COUNTED).parquet(f"{path}/chunks")
    texts = chunks.where("tokens is not null")

    same = Window.partitionBy("word")
    words = chunks.where("word is not null").select("chunk", "place", "word", "n", "spelling")
    leads = F.min(F.when(F.col("n") > 0, F.col("chunk"))).over(same) == F.col("chunk")
    summed = words.withColumns({"c": F.sum("n").over(same), "leads": F.coalesce(leads, F.lit(False))})
    spelling = F.when(F.col("c") == 0, F.col("spelling")).alias("spelling")
    summed.select("chunk", "place", F.col("word").bitwiseAND(0xFFFF).cast("int").alias("word"), "c", "leads", spelling).write.option("compression", "zstd").parquet(f"{path}/words")
    counted = spark.read.parquet(f"{path}/words")
    total, distinct, shares = _class_totals(spark, counted)

    both = counted.drop("leads").unionByName(texts.select("chunk", "texts", "tokens"), allowMissingColumns=True)
    both.groupBy("chunk").applyInArrow(_classify(total, distinct, shares), PIECES).write.option("compression", "zstd").parquet(f"{path}/pieces")
    pieces = spark.read.schema(PIECES).parquet(f"{path}/pieces")

    letter_odds = log_odds(_summed(chunks.where("letters is not null").select("letters").mapInArrow(_letter_counts, "block int, counts binary"), 2 * LETTER_SLOTS))
    lessons = pieces.select("learn", "lengths", "lesson", "words")
    learned = _summed(lessons.mapInArrow(_class_counts, "block int, counts binary"), 2 * CLASS_SLOTS + 2 * FOLLOWED * CODES)
    class_counts, followed = np.split(learned, [2 * CLASS_SLOTS])
    odds = (log_odds(class_counts), letter_odds, _sure_odds(*_branches(shares)), _followed_odds(followed))
    scored = pieces.mapInArrow(_score(*odds), "id long, n_tokens long, n_known long, base_score double, bits double")
    return scored.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", (-F.col("bits") * np.log10(2).item()).alias("score"), "bits"
    )
