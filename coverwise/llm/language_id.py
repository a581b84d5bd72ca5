"""Language identification with a bit-sliced Bloom filter of letter n-grams.

Every slot of the filter holds one bit per language.  An n-gram of a language
sets that language's bit in a few slots; the bitwise AND of an n-gram's slots
gives all languages that contain it, in one look-up.  Each 64 languages have
slots of their own, so the filter grows in proportion to the languages.  A text is in the language
that contains most of its n-grams, after each language's count is corrected
for the filter's false positives.

Scripts of syllables or ideographs, such as Korean and Chinese, have so many
characters that few runs of four are frequent; an n-gram has two letters there.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from coverwise.llm.runtime import start
from coverwise.llm.shingles import mix

UNKNOWN = "und"
GRAM = 4
SHORT_GRAM = 2
# Code points of syllables and ideographs: Ethiopic to Canadian, kana to Vai, Hangul and compatibility forms, rare ideographs.
MANY_LETTERS = ((0x1200, 0x1680), (0x3040, 0xA640), (0xAC00, 0xFB00), (0x20000, 0x110000))
HASHES = 3
SLOT_BITS = 64
SLOTS_PER_GRAM = 12
CHUNK_CHARS = 1 << 19
_CODES = mix(np.arange(101, 101 + GRAM, dtype="u8")) | np.uint64(1)


@dataclass(frozen=True)
class LanguageFilter:
    """Language names, slots of language bits for each SLOT_BITS languages, and each language's false-positive rate."""

    languages: tuple[str, ...]
    slots: tuple[np.ndarray, ...]
    false_positive: np.ndarray


def fit_language_filter(labelled: DataFrame, sample_per_language: int = 4000, min_share: float = 2e-5,
                        text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Learn the n-grams of each language from labelled texts.

    About ``sample_per_language`` rows of each language are read, drawn over
    the whole table.  An n-gram belongs to a language if it makes up at least
    ``min_share`` of the language's n-grams, which bounds the filter to
    ``1 / min_share`` n-grams for each language.  Null texts
    and null languages are ignored; without labelled rows no language is known.
    """
    start(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        "text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageFilter((), (), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))])
    counts = rows.filter(F.rand(7) < share[F.col("lang")]).mapInArrow(_count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilter((), (), np.zeros(0))
    languages = tuple(sorted(totals, key=lambda lang: (-sizes[lang], lang)))
    least = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, n * min_share)])
    kept = counts.filter(F.col("n") >= least[F.col("lang")]).select("lang", "gram").toArrow()
    grams = kept.column("gram").to_numpy().view("u8")
    number = {lang: i for i, lang in enumerate(languages)}
    of_gram = np.array([number[x] for x in kept.column("lang").to_pylist()], "i8")
    slots, rates = [], []
    for first in range(0, len(languages), SLOT_BITS):
        ours = (of_gram >= first) & (of_gram < first + SLOT_BITS)
        part, filled = _fill(grams[ours], of_gram[ours] - first, min(SLOT_BITS, len(languages) - first))
        slots.append(part)
        rates.append(filled ** HASHES)
    return LanguageFilter(languages, tuple(slots), np.concatenate(rates))


def _fill(grams: np.ndarray, numbers: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of up to SLOT_BITS languages, and the share of them that each language fills."""
    slots = np.zeros(1 << int(np.ceil(np.log2(max(64, SLOTS_PER_GRAM * len(grams))))), "u8")
    bits = np.uint64(1) << numbers.astype("u8")
    for at in _slots(grams, len(slots)):
        np.bitwise_or.at(slots, at, bits)
    filled = np.array([np.mean(slots >> np.uint64(i) & np.uint64(1)) for i in range(languages)])
    width = next(w for w in (8, 16, 32, SLOT_BITS) if languages <= w)
    return slots.astype(f"u{width // 8}"), filled


def identify_language(docs: DataFrame, known: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text.

    ``score`` is the corrected share of the text's n-grams that the predicted
    language contains, from 0 to 1.  Texts that are null or hold no letter,
    and all texts if no language is known, get ``und`` and 0.  Of
    languages with equal shares, the one with most labelled texts is taken.  Existing columns named
    ``lang_pred`` or ``score`` are replaced.
    """
    spark = start(docs.sparkSession)
    shared = spark.sparkContext.broadcast(known)
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("lang_pred", "score")])
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            name = np.full(batch.num_rows, UNKNOWN, object)
            score = np.zeros(batch.num_rows)
            for first, grams, starts in _grams(batch.column(text_col)):
                rows = np.flatnonzero(np.diff(starts))
                if not rows.size or not known.languages:
                    continue
                hits = []
                for number, slots in enumerate(known.slots):
                    found = None
                    for at in _slots(grams, len(slots)):
                        found = slots[at] if found is None else found & slots[at]
                    hits += [np.add.reduceat(found >> found.dtype.type(i) & found.dtype.type(1), starts[rows], dtype="i8")
                             for i in range(min(SLOT_BITS, len(known.languages) - number * SLOT_BITS))]
                hits = np.stack(hits, axis=1)
                share = hits / np.diff(starts)[rows][:, None]
                share = np.clip((share - known.false_positive) / (1 - known.false_positive), 0, 1)
                best = share.argmax(axis=1)
                name[rows + first] = np.array(known.languages, object)[best]
                score[rows + first] = share[np.arange(len(rows)), best]
            yield batch.append_column("lang_pred", pa.array(name, pa.string())).append_column("score", pa.array(score))

    return docs.mapInArrow(predict, schema)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for first, grams, starts in _grams(batch.column("text")):
            of_row = np.repeat(langs[first:first + len(starts) - 1], np.diff(starts))
            for lang in np.unique(of_row.astype(str)):
                values, n = np.unique(grams[of_row == lang], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(n), pa.string()), "gram": pa.array(values.view("i8")), "n": pa.array(n)})


def _slots(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """HASHES slots of each n-gram, by double hashing."""
    step = (grams >> np.uint64(32)) | np.uint64(1)
    for k in range(HASHES):
        yield ((grams + np.uint64(k) * step) & np.uint64(size - 1)).astype("i8")


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, "u4")
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] == "L":
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _has_many_letters(codes: np.ndarray) -> np.ndarray:
    """Whether each letter is of a script of syllables or ideographs."""
    found = codes >= MANY_LETTERS[0][0]
    at = np.flatnonzero(found)
    found[at] = np.any([(codes[at] >= low) & (codes[at] < high) for low, high in MANY_LETTERS], axis=0)
    return found


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, n-gram hashes, starts) for consecutive rows, about CHUNK_CHARS at a time.

    Everything between words counts as one blank, and a text begins and ends
    with one, so a single letter has an n-gram too.
    """
    ends = np.cumsum(pc.utf8_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype("i8"))
    first = 0
    while first < len(column):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + CHUNK_CHARS, "right")))
        texts = [t or "" for t in column.slice(first, last - first).to_pylist()]
        # two blanks between texts: one ends a text, one begins the next
        codes = _letters()[np.frombuffer((" " + "  ".join(texts) + "  ").encode("utf-32-le"), "u4")]
        begin = np.concatenate([[0], np.cumsum([len(t) + 2 for t in texts])])
        keep = codes != 0
        keep[1:] |= codes[:-1] != 0
        keep[begin[:-1]] = True
        at = np.concatenate([[0], np.cumsum(keep)])
        text_begin = at[begin]
        codes = np.concatenate([codes[keep], np.zeros(GRAM, "u4")]).astype("u8")
        hashes = np.zeros(at[-1], "u8")
        for k in range(SHORT_GRAM):
            hashes += codes[k:k + at[-1]] * _CODES[k]
        short = _has_many_letters(codes[1:at[-1] + 1])
        for k in range(SHORT_GRAM, GRAM):
            np.add(hashes, codes[k:k + at[-1]] * _CODES[k], out=hashes, where=~short)
        inside = codes[1:at[-1] + 1] != 0  # a letter in its second place, so a gram never reaches the next text's letters
        starts = np.concatenate([[0], np.cumsum(inside)])[text_begin]
        yield first, mix(hashes[inside]), starts
        first = last
