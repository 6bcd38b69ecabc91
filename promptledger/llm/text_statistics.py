"""Counts over whole texts that quality rules and classifiers read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptledger.llm.text_arrays import BYTE_CODES, IS_SPACE, Texts, prefix_sums, range_hashes, text_slices, words_of

REPEAT_WINDOW = 5
STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_marks",
    "n_single_chars",
    "n_echoes",
]


def byte_table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = byte_table("#*$%&|<>")
CAPITALS = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = byte_table("0123456789")
MARKS = byte_table("!?")


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each offset to the next."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(sums[offsets])


def times_found(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each hash occurs in its group, and whether an earlier equal one exists."""
    order = np.lexsort((hashes, group))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (group[order][1:] != group[order][:-1])
    number = np.cumsum(fresh) - 1
    times, again = np.empty(len(order), np.int64), np.empty(len(order), bool)
    times[order] = np.bincount(number)[number] if len(order) else 0
    again[order] = ~fresh
    return times, again


def line_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each document, and those equal to an earlier line of it."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.union1d(breaks + 1, texts.offsets[:-1])
    starts = starts[starts < len(texts.data)]
    document = np.searchsorted(texts.offsets, starts, "right") - 1
    next_break = np.append(breaks, len(texts.data))[np.searchsorted(breaks, starts)]
    ends = np.minimum(next_break, texts.offsets[document + 1])
    worded = np.concatenate([[0], np.cumsum(~IS_SPACE[texts.data])])
    full = worded[ends] > worded[starts]
    starts, ends, document = starts[full], ends[full], document[full]
    _, again = times_found(document, range_hashes(prefix_sums(BYTE_CODES[texts.data]), starts, ends))
    size = len(texts.offsets) - 1
    return np.bincount(document, minlength=size), np.bincount(document, again, minlength=size).astype(np.int64)


def count_text(texts: Texts) -> list[np.ndarray]:
    """The values of ``STATISTICS`` for each document of the slice."""
    words = words_of(texts)
    n_words = np.diff(words.offsets)
    document = np.repeat(np.arange(len(n_words)), n_words)
    first_byte = texts.data & 0xC0 != 0x80
    letters = np.concatenate([[0], np.cumsum(first_byte)])
    single = letters[words.ends] - letters[words.starts] == 1
    _, again = times_found(document, words.hashes)

    windows = np.flatnonzero(np.arange(len(document)) + REPEAT_WINDOW <= words.offsets[document + 1])
    hashes = range_hashes(prefix_sums(words.hashes), windows, windows + REPEAT_WINDOW)
    repeated = windows[times_found(document[windows], hashes)[0] > 1]
    change = np.zeros(len(document) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + REPEAT_WINDOW, -1)
    covered = np.cumsum(change[:-1]) > 0

    echo = np.zeros(len(document), bool)
    echo[1:] = (words.hashes[1:] == words.hashes[:-1]) & (document[1:] == document[:-1])
    lines, same_lines = line_counts(texts)
    return [
        n_words,
        sums_between(first_byte & ~IS_SPACE[texts.data], texts.offsets),
        sums_between(SYMBOLS[texts.data], texts.offsets),
        same_lines,
        sums_between(covered, words.offsets),
        lines,
        n_words - sums_between(again, words.offsets),
        sums_between(CAPITALS[texts.data], texts.offsets),
        sums_between(DIGITS[texts.data], texts.offsets),
        sums_between(MARKS[texts.data], texts.offsets),
        sums_between(single, words.offsets),
        sums_between(echo, words.offsets),
    ]


def text_statistics(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the counts of every whole ``text``; a null text counts as empty.

    No kept column may have the name of a count; ``text`` itself may be kept.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                counts = [pa.array(c, pa.int64()) for c in count_text(texts)]
                kept = [batch.column(k).slice(texts.first, len(texts.offsets) - 1) for k in keep]
                yield pa.RecordBatch.from_arrays([*kept, *counts], [*keep, *STATISTICS])

    kept = [f"`{k}` {documents.schema[k].dataType.simpleString()}" for k in keep]
    schema = ", ".join([*kept, *(f"{name} bigint" for name in STATISTICS)])
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(scan, schema)


def per(count: str, total: str) -> Column:
    """A count as a share of another, 0 where that is 0."""
    return F.col(count) / F.greatest(F.col(total), F.lit(1))


def measures() -> dict[str, Column]:
    """Length-independent measures of a text, all larger for odder texts but for the word length."""
    return {
        "symbols": per("n_symbols", "n_words"),
        "marks": per("n_marks", "n_words"),
        "single_chars": per("n_single_chars", "n_words"),
        "echoes": per("n_echoes", "n_words"),
        "dup_lines": per("n_dup_lines", "n_lines"),
        "repeats": per("n_repeat_words", "n_words"),
        "capitals": per("n_capitals", "word_chars"),
        "digits": per("n_digits", "word_chars"),
        "word_length": per("word_chars", "n_words"),
    }
