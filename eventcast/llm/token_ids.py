"""Token ids of whole texts, with a `tokenizers` file whose path the caller gives.

Where a tokenizer drops white space and never joins letters with other signs, a text's ids are
those of its letter runs, digits and sign runs in a row. Each distinct one, told apart by a 64-bit
hash, is then encoded once for a Python worker instead of at every occurrence. Other tokenizers,
and texts that spell out a special token, encode text by text.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventcast.llm.shingles import hash_powers, row_chunks, span_hashes, string_buffers, word_spans

WORD_FILE = "word_bpe_49k.json"
BATCH_BYTES = 4 << 20
BATCH_ROWS = 1 << 15
CACHED_PARTS = 600_000

#: Pre-tokens of the word-wise tokenizers: English endings, letter runs, single digits, the rest.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS = "a-zªµºß-öø-ɏ"
_BLANK, _LETTER, _DIGIT, _SIGN, _HARD = range(5)
_KINDS = np.full(256, _HARD, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = _BLANK
_KINDS[0x21:0x7F] = _SIGN
_KINDS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0xC0), *range(0xC3, 0xC9)]] = _LETTER
_KINDS[0x30:0x3A] = _DIGIT
_KINDS[0x27] = _HARD
_SIMPLE = re.compile(f"[!-@\\[-~{_LETTERS}]+")
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text, read on the driver and sent along with the tasks.

    `path` is a file, or a folder holding the default file; it defaults to $TOKENIZER_DIR.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, WORD_FILE) if os.path.isdir(path) else path, encoding="utf-8") as f:
        return f.read()


def id_type(settings: str) -> np.dtype:
    """Little-endian unsigned type that holds every id of the tokenizer."""
    loaded = json.loads(settings)
    top = max([0, *loaded["model"]["vocab"].values(), *(t["id"] for t in loaded.get("added_tokens") or [])])
    return np.dtype("<u2" if top < 1 << 16 else "<u4")


def worker_state(name: str) -> dict:
    """A dictionary that outlives the task in a reused Python worker."""
    return sys.modules.setdefault(name, ModuleType(name)).__dict__.setdefault("state", {})


class Encoder:
    """Encodes Arrow string arrays to flat ids and offsets."""

    def __init__(self, settings: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.state = worker_state("eventcast_token_ids")
        if self.state.get("settings") != settings:
            self.state.clear()
            loaded = json.loads(settings)
            stages = (loaded.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
            kinds = [n.get("type") for n in (loaded.get("normalizer") or {}).get("normalizers") or []]
            by_part = stages[0].get("pattern") == {"Regex": SPLIT} and kinds == ["NFC", "Replace", "Lowercase"]
            spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
            letters = {c: spell(chr(c))[0][0] for c in range(0x80, 0x250)}
            self.state.update(settings=settings, tokenizer=Tokenizer.from_str(settings), by_part=by_part, parts={}, letters=letters)
        self.tokenizer, self.by_part, self.parts, self.letters = (self.state[k] for k in ("tokenizer", "by_part", "parts", "letters"))
        self.tokenize = self.tokenizer.model.tokenize
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _part(self, part: str) -> bytes:
        """Ids of a word or a part of one. Latin letters need no normaliser but for their case."""
        low = part.lower()
        if low.isascii() and low.isalpha():
            return array("I", [t.id for t in self.tokenize(low)]).tobytes()
        if not _SIMPLE.fullmatch(low):
            return self._whole(part).tobytes()
        pieces = [p.translate(self.letters) for p in _PARTS.findall(low)]
        return array("I", [t.id for p in pieces for t in self.tokenize(p)]).tobytes()

    def _by_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, bounds = string_buffers(texts)
        chunks, hashes, places, firsts = list(row_chunks(bounds)), [], [], []
        powers, inverses = hash_powers(bounds, chunks)
        for first, last in chunks:
            own = bounds[first : last + 1] - bounds[first]
            text = raw[bounds[first] : bounds[last]]
            starts, ends = _part_spans(text, own)
            hashes.append(span_hashes(text, starts, ends, powers, inverses))
            places.append(np.stack([starts, ends]) + bounds[first])
            firsts.append(np.searchsorted(starts, own[:-1]) + sum(map(len, hashes[:-1])))
        hashed, (starts, ends) = np.concatenate(hashes), np.concatenate(places, 1)
        coded = pa.array(hashed).dictionary_encode()
        codes = coded.indices.to_numpy()
        example = np.empty(len(coded.dictionary), np.int64)
        example[codes[::-1]] = np.arange(len(codes))[::-1]
        known, found = self.parts, []
        for key, a, b in zip(coded.dictionary.to_pylist(), starts[example].tolist(), ends[example].tolist(), strict=True):
            ids = known.get(key)
            if ids is None:
                ids = self._part(raw[a:b].tobytes().decode())
                if len(known) < CACHED_PARTS:
                    known[key] = ids
            found.append(ids)
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.array([len(x) // 4 for x in found], np.int64)
        lengths = sizes[codes]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        take = np.arange(offsets[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - offsets[:-1], lengths)
        return ids[take], offsets[np.concatenate([*firsts, [len(codes)]])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (one more at the end). Null is empty."""
        texts = texts.fill_null("")
        marked = [pc.match_substring(texts, m).to_numpy(zero_copy_only=False) for m in self.marks]
        whole = np.logical_or.reduce([np.full(len(texts), not self.by_part), *marked])
        if not whole.any():
            return self._by_parts(texts) if len(texts) else (np.zeros(0, "<u4"), np.zeros(1, np.int64))
        found = []
        for k, alone in enumerate(whole.tolist()):
            found.append(self._whole(texts[k].as_py()) if alone else self._by_parts(texts.slice(k, 1))[0])
        return np.concatenate(found), np.cumsum([0, *map(len, found)])


def _part_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that are encoded independently: letter runs, digits and runs of other signs.

    A word with bytes whose class isn't plain, such as an apostrophe, stays whole.
    """
    starts, ends = word_spans(raw, bounds)
    kind = _KINDS[raw]
    hard = kind == _HARD
    hard[:-1] |= (raw[:-1] == 0xC3) & ((raw[1:] == 0x97) | (raw[1:] == 0xB7))
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    sums = np.concatenate([[0], np.cumsum(hard)])
    for k in np.flatnonzero(sums[ends] > sums[starts]).tolist():
        cut[starts[k] : ends[k]] = False
    cut[starts] = cut[ends] = True
    solid = np.concatenate([kind != _BLANK, [False]])
    begin = np.flatnonzero(cut & solid)
    edges = np.flatnonzero(cut)
    return begin, edges[np.searchsorted(edges, begin, "right")]


def text_batches(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of about `size` bytes of text and at most BATCH_ROWS rows, whatever a batch holds."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            done = sizes[row - 1] if row else 0
            end = min(row + BATCH_ROWS, max(row + 1, int(np.searchsorted(sizes, done + size, "right"))))
            yield batch.slice(row, end - row)
            row = end
