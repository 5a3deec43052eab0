"""Finding of license notices in whole texts.

A notice is a word of granting ("licensed", "under", "License:") that the name of a license follows
in the same sentence. Texts are searched as a whole, and any white space or punctuation may stand
between two words, so a notice is found within a longer sentence and over several lines as well.
"Not licensed under" grants nothing. Such a notice is too short to share much with any window of a
text, so its names are searched directly.

The licenses themselves lie in the folder licenses/, without the parts that others share word for
word, such as disclaimers and examples of notices. Texts are cut into windows of WINDOW shingles of
WORDS words, each of which overlaps the next by half. One-permutation MinHash deals a window's
shingles to 2 ** BIN_BITS bins by the first bits of their hashes, about 14 of which get any, and the
least hash of each bin is a band. Bands retrieve the windows that may come from a license: one that
shares two fifths of its shingles with a part of a license does so with a chance of about
1 - 0.6 ** 14, over 99.9 %, and one that is copied always does. Then shingles are compared exactly: a
license must hold half of the window, some of it as the only one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = r"(?:version |v\W*)?"
PUBLISHED = r"(?:as published by the Free Software Foundation (?:either |only )?)?"

def _number(version: str) -> str:
    """Matches "4.0" and "4" for 4.0, but not the start of another version."""
    major, minor = version.split(".")
    return rf"{major}\b(?!\.[1-9])" if minor == "0" else rf"{major}\.{minor}\b"


def _gnu(kind: str, short: str, version: str | None) -> str:
    """Names of a GNU license; without a version those that tell none."""
    name = rf"GNU {kind}Public Lic\w++(?: (?:{short})\b)?+|{short}"
    if version:
        return rf"(?:{name})[^\w.!?]*{PUBLISHED}{VERSION}{_number(version)}|version {_number(version)} (?:or later )?of the (?:{name})\b(?! into a single)"
    return rf"(?<!\d\W{{1,4}}of\W{{1,4}}the\W{{1,4}}(?:GNU\W{{1,4}})?)(?:{name})\b(?! with none of)(?![^\w.!?]*{PUBLISHED}{VERSION}\d)"


def _commons(parts: str, version: str) -> str:
    return rf"(?:CC|Creative ?Commons(?: org licen[sc]es)?) (?:BY|Attribution) {parts}(?:Lic\w+ )?{VERSION}{_number(version)}"


GNU = {
    "GPL": (r"(?!Lesser|Library|Affero)\w+ ", r"(?<!(?:Lesser|Library|Affero)\W{1,4})\bGPL", ("1.0", "2.0", "3.0", None)),
    "LGPL": ("(?:Lesser|Library) General ", r"\bLGPL|\b(?:Lesser|Library) GPL", ("2.0", "2.1", "3.0", None)),
    "AGPL": ("Affero General ", r"\bAGPL|\bAffero GPL", ("3.0", None)),
}
NC, SA, ND = r"(?:NC|Non\W?Commercial) ", r"(?:SA|Share\W?Alike) ", r"(?:ND|No\W?Deriv\w*) "
COMMONS = {"BY": "", "BY-SA": SA, "BY-ND": ND, "BY-NC": NC, "BY-NC-SA": NC + SA, "BY-NC-ND": NC + ND}
#: license -> regular expression of its names; a space stands for all that can be between two words
NAMES = {
    "Apache-2.0": rf"Apache (?:Software )?(?:Lic\w+ )?{VERSION}{_number('2.0')}",
    "MIT": r"(?:MIT|Expat) Lic\w+|(?<=(?:licen[sc]ed under|licen[sc]ed under the|licen[sc]e|identifier|\bor|/)\W{0,4})(?-i:MIT)\b(?!-\w)",
    "MPL-1.1": rf"(?:Mozilla Public Lic\w+|\bMPL) {VERSION}{_number('1.1')}",
    "MPL-2.0": rf"(?:Mozilla Public Lic\w+|\bMPL) {VERSION}{_number('2.0')}",
    "Zlib": r"zlib(?: libpng)? Lic\w+",
    "Unlicense": r"\bUnlicense\b",
    "BSD-2-Clause": r"BSD 2 Clause|(?:2 Clause|Simplified) BSD",
    "BSD-3-Clause": r"BSD style lic\w+|BSD 3 Clause|(?:3 Clause|New|Modified|Revised) BSD",
    **{f"{name}-{v}" if v else name: _gnu(kind, short, v) for name, (kind, short, versions) in GNU.items() for v in versions},
    **{f"CC-{kind}-{v}": _commons(parts, v) for kind, parts in COMMONS.items() for v in ("1.0", "2.0", "2.5", "3.0", "4.0")},
}
#: license -> what names it without a word of granting before it
ALONE = {
    "MIT": r"\b(?-i:MIT) licensed\b|(?m:^[#*=\t\x20]{0,9}(?:The )?MIT Licen[sc]e(?: \(MIT\))?[*=\t\x20]{0,9}\r?$)",
    "Unlicense": r"\bThis is free and unencumbered software released into the public domain",
}
#: ends a word of granting that no "not" stands before, with one word between them at most
GRANTED = r"(?<!\bnot\W{1,4}(?:\w{1,12}\W{1,4})?\w{2,12})"
#: a word of granting or a heading, and the rest of the sentence up to the name
HEADING = r"licen[sc]e(?=[#*=\t\x20]{0,9}[\r\n])(?<=(?:^|[\r\n])[#*=\t\x20]{0,9}licen[sc]e)"
GRANT = rf"\b(?:under|licen[sc]ed|released(?! version)|distributed|governed by|subject to|(?:licen[sc]e|identifier)(?=\s{{0,9}}:)|{HEADING}){GRANTED}"
GAP = r"(?:[^\w.!?]++|[.](?=\w)){1,3}+"
SENTENCE = rf"{GAP}(?:\w++{GAP}){{0,20}}?"
RESERVED = "All-Rights-Reserved"
RESERVING = r"(?i)\b(?:all rights (?:are )?reserved|alle rechte vorbehalten|tous droits r\S+s|todos los derechos reservados)\b".replace(" ", r"\W+")
WORDS = 4
WINDOW = 32
BIN_BITS = 4
OWN = 12


def license_texts() -> dict[str, str]:
    """license -> its own text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}


def _shingled(text: str) -> str:
    """SQL for the hashes of a text's shingles, in the order of the text."""
    shingle = ", ".join(f"words[i + {k}]" for k in range(WORDS))
    hashes = f"transform(sequence(0, size(words) - {WORDS}), i -> xxhash64({shingle}))"
    return f"transform(array(split(lower({text}), '[^a-z0-9]+')), words -> if(size(words) < {WORDS}, cast(array() as array<bigint>), {hashes}))[0]"


def _hashed(spark: SparkSession, texts: Mapping[str, str]) -> dict[str, np.ndarray]:
    """license -> hashes of its shingles, in order; licenses are few and of a fixed size."""
    rows = spark.createDataFrame(list(texts.items()), "name string, text string").selectExpr("name", f"{_shingled('text')} as codes")
    return {r["name"]: np.array(r["codes"], np.int64) for r in rows.collect() if r["codes"]}


def _bands(codes: np.ndarray) -> np.ndarray:
    """The bands of all windows of a license, whatever shingle they begin at."""
    windows = np.sort(np.lib.stride_tricks.sliding_window_view(codes, min(WINDOW, len(codes))), axis=1)
    bins = windows >> (64 - BIN_BITS)
    return np.unique(windows[np.diff(bins, axis=1, prepend=bins[:, :1] - 1) != 0])


def _retrieved(text: str, licenses: Mapping[str, np.ndarray]) -> str:
    """SQL for the windows of a text that have a band in common with a window of a license."""
    bands = np.unique(np.concatenate([_bands(codes) for codes in licenses.values()]))
    least = f"i = 0 or shiftright(code, {64 - BIN_BITS}) <> shiftright(ordered[i - 1], {64 - BIN_BITS})"
    common = f"filter(ordered, (code, i) -> code in ({', '.join(f'{b}L' for b in bands.tolist())}) and ({least}))"
    windows = f"transform(sequence(1, greatest(size(codes), 1), {WINDOW // 2}), at -> slice(codes, at, {WINDOW}))"
    found = f"filter(transform({windows}, part -> sort_array(part)), ordered -> size({common}) > 0)"
    return f"transform(array({_shingled(text)}), codes -> {found})[0]"


def _codes(codes: np.ndarray) -> Column:
    return F.split(F.lit(" ".join(map(str, codes.tolist()))), " ").cast("array<bigint>")


def _holding(licenses: Mapping[str, np.ndarray]) -> Callable[[Column], Column]:
    """For retrieved windows, the licenses that some of them come from.

    A license must hold half of the window's shingles, or of its own where it is shorter. Half as
    many as its most telling window has, and at most OWN, must be shingles that no other has.
    """
    held = Counter(code for codes in licenses.values() for code in set(codes.tolist()))

    def of(name: str, windows: Column) -> Column:
        codes = licenses[name]
        only = np.array([held[c] == 1 for c in codes.tolist()])
        most = int(np.lib.stride_tricks.sliding_window_view(only, min(WINDOW, len(codes))).sum(1).max())
        if not most:
            return F.lit(None).cast("string")
        known = F.array_distinct(F.array_intersect(F.flatten(windows), _codes(np.unique(codes))))
        own = F.array_intersect(F.flatten(windows), _codes(np.unique(codes[only])))

        def comes_from(window: Column, known: Column, own: Column) -> Column:
            half = F.size(F.array_intersect(window, known)) * 2 >= F.least(F.size(window), F.lit(len(codes)))
            return half & (F.size(F.array_intersect(window, own)) >= min(OWN, -(-most // 2)))

        found = _with(F.struct(known.alias("known"), own.alias("own")), lambda x: F.exists(windows, lambda w: comes_from(w, x["known"], x["own"])))
        return F.when(found, name)

    return lambda windows: F.array(*(of(name, windows) for name in licenses))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _pattern(names: Mapping[str, str]) -> str:
    """Matches a text that grants one of the licenses by name."""
    alone = "".join(f"|{ALONE[n]}" for n in names if n in ALONE)
    return "(?i)" + f"{GRANT}{SENTENCE}(?:{'|'.join(names.values())}){alone}".replace(" ", r"\W+")


def find_licenses(
    docs: DataFrame,
    names: Mapping[str, str] = NAMES,
    texts: Mapping[str, str] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For every row: id_column and licenses, the sorted names of the licenses found in its text.

    These are the licenses that it grants by name, those whose own text it holds in whole or in
    part (`texts`, license_texts() by default), and RESERVED where it reserves all rights. Null,
    empty and other texts have an empty list. Every row is searched on its own, so repeated and
    null ids keep their rows and findings. Other columns are ignored.
    """
    text = F.col(text_column).cast("string")
    none = F.expr("cast(array() as array<string>)")
    licenses = _hashed(docs.sparkSession, license_texts() if texts is None else texts)
    holding = _holding(licenses)
    held = none
    if licenses:
        retrieved = F.expr(_retrieved(f"cast(`{text_column}` as string)", licenses))
        held = _with(retrieved, lambda windows: F.when(F.size(windows) > 0, holding(windows)).otherwise(none))

    any_name = text.rlike(_pattern(names))
    named = F.when(any_name, F.array(*(F.when(text.rlike(_pattern({n: names[n]})), n) for n in names))).otherwise(none)
    reserved = F.array(F.when(text.rlike(RESERVING), RESERVED))
    found = F.concat(named, F.coalesce(held, none), reserved)
    return docs.select(F.col(id_column), F.coalesce(F.array_sort(F.array_distinct(F.array_compact(found))), none).alias("licenses"))
