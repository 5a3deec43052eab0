"""Token counts of whole texts under a unigram vocabulary.

A word's best segmentation is the one whose pieces have the highest sum of log-probabilities. The
distinct words of a batch are walked as a trie, in sorted order: the forward scores of a prefix
are computed once for all words that share it, and each word stores the token count at its end.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.llm.token_ids import text_batches, worker_state

PIECE_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
CACHED_WORDS = 500_000


def ranked_pieces(path: str | None = None) -> dict[str, float]:
    """Pieces of a `sentencepiece` file with log-probabilities from their ranks by Zipf's law.

    `path` is a file, or a folder holding the default file; it defaults to $TOKENIZER_DIR.
    """
    from sentencepiece import SentencePieceProcessor

    path = path or os.environ["TOKENIZER_DIR"]
    model = SentencePieceProcessor(model_file=os.path.join(path, PIECE_FILE) if os.path.isdir(path) else path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    total = np.log(np.sum(1 / np.arange(1, len(ranked) + 1)))
    return {model.id_to_piece(i): float(-np.log(r + 1) - total) for r, i in enumerate(ranked)}


def count_tokens(words: Iterable[str], pieces: Mapping[str, float], longest: int) -> Iterator[tuple[str, int]]:
    """(word, tokens) for words in sorted order. A character without a piece counts as its UTF-8 bytes.

    Of equally likely segmentations the one with fewer tokens counts.
    """
    unknown = min(pieces.values(), default=0.0) - 10
    before, scores, counts = "", [0.0], [0]
    for word in words:
        shared = 0
        for a, b in zip(before, word, strict=False):
            if a != b:
                break
            shared += 1
        del scores[shared + 1 :], counts[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            spelt = len(word[end - 1].encode("utf-8", "replace"))
            best, least = scores[end - 1] + spelt * unknown, counts[end - 1] + spelt
            for start in range(max(0, end - longest), end):
                own = pieces.get(word[start:end])
                if own is not None:
                    total, n = scores[start] + own, counts[start] + 1
                    if total > best or (total == best and n < least):
                        best, least = total, n
            scores.append(best)
            counts.append(least)
        before = word
        yield word, counts[-1]


def token_counts(docs: DataFrame, pieces: Mapping[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: id_column, n_words (runs between ASCII white space) and n_tokens.

    Null and empty texts have none of either. Rows that repeat an id keep their own counts. Other
    columns are ignored.
    """
    pieces = dict(pieces)
    longest = max(map(len, pieces), default=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state("eventcast_token_counts")
        if state.get("pieces") != pieces:
            state.update(pieces=pieces, words={})
        known = state["words"]
        for batch in text_batches(batches):
            split = pc.ascii_split_whitespace(batch.column(1).fill_null(""))
            coded = split.flatten().dictionary_encode()
            words = coded.dictionary.to_pylist()
            fresh = sorted(WORD_START + w for w in words if w and w not in known)
            new = {w[1:]: n for w, n in count_tokens(fresh, pieces, longest)}
            counts = np.array([0 if not w else known[w] if w in known else new[w] for w in words], np.int64)
            if len(known) < CACHED_WORDS:
                known.update(new)
            solid = np.array([bool(w) for w in words], np.int64)
            codes, bounds = coded.indices.to_numpy(), split.offsets.to_numpy().astype(np.int64)
            totals = [np.diff(np.concatenate([[0], np.cumsum(v[codes])])[bounds - bounds[0]]) for v in (solid, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, totals)], ["id", "n_words", "n_tokens"])

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return rows.mapInArrow(run, "id long, n_words long, n_tokens long").withColumnRenamed("id", id_column)
