"""Removal of passages that an earlier document already holds, by suffix automata.

Passages are compared as words. The corpus is sharded by content so that a passage and its repeats meet in one
task; there the earlier passages form a suffix automaton, and later ones stream through it for their matching
statistics: the longest earlier match that ends at each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptledger.llm.repeated_windows import Symbols, covered_symbols, repeated_ranges
from promptledger.llm.staging import prepare
from promptledger.llm.text_arrays import Texts, text_slices, words_of

PASSAGE_WORDS = 50
ANCHOR_WORDS = 10


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.longest = [-1], [0]

    def _split(self, state: int, symbol: int, target: int) -> int:
        """A copy of ``target`` for the substrings that end in ``state`` and ``symbol``."""
        copy = len(self.next)
        self.next.append(dict(self.next[target]))
        self.longest.append(self.longest[state] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list) -> None:
        """Add a sequence and all its substrings."""
        last = 0
        for symbol in sequence:
            known = self.next[last].get(symbol)
            if known is not None:
                last = known if self.longest[known] == self.longest[last] + 1 else self._split(last, symbol, known)
                continue
            state = len(self.next)
            self.next.append({})
            self.longest.append(self.longest[last] + 1)
            self.link.append(0)
            at = last
            while at >= 0 and symbol not in self.next[at]:
                self.next[at][symbol] = state
                at = self.link[at]
            if at >= 0:
                target = self.next[at][symbol]
                exact = self.longest[target] == self.longest[at] + 1
                self.link[state] = target if exact else self._split(at, symbol, target)
            last = state

    def matches(self, sequence: list) -> Iterator[int]:
        """For each symbol, the length of the longest known substring that ends there."""
        state = length = 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            yield length


def repeats_of_earlier(length: int):
    """Compare blocks in document order: each against an automaton of the blocks of smaller documents."""

    def compare(doc_ids: np.ndarray, blocks: list) -> Iterator[list]:
        automaton, waiting, current = SuffixAutomaton(), [], None
        for doc_id, block in zip(doc_ids.tolist(), blocks):
            if doc_id != current:
                for earlier in waiting:
                    automaton.add(earlier)
                waiting, current = [], doc_id
            words = block.tolist()
            yield [end + 1 - length for end, match in enumerate(automaton.matches(words)) if match >= length]
            waiting.append(words)

    return compare


def word_codes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(texts)
    return words.hashes, words.offsets


def remove_repeated_passages(documents: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Take every passage of ``length`` words out of all documents but the one with the smallest ``doc_id``.

    Returns ``documents`` with ``text`` less the words that a repeated passage covers (each with the white
    space after it), ``n_words`` before and ``n_removed``. Passages are judged on the input texts, and
    repeats within one document stay. Texts without words and null texts are returned as they are; rows that
    share an id count as one document; no documents give none. Columns named ``n_words`` or ``n_removed`` are
    replaced.
    """
    others = [f for f in documents.schema.fields if f.name not in ("doc_id", "text", "n_words", "n_removed")]
    kept_as = {f.name: f"kept_{i}" for i, f in enumerate(others)}
    documents = documents.select("doc_id", "text", *[F.col(f"`{name}`").alias(new) for name, new in kept_as.items()])
    symbols = Symbols(word_codes, 8, length, min(ANCHOR_WORDS, length))
    marked = repeated_ranges(documents, symbols, repeats_of_earlier(length), everywhere=False)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, texts_in = batch.column("repeated"), batch.column("text")
            texts_out, counts, removed = [], [], []
            for texts in text_slices(texts_in):
                words = words_of(texts)
                for k in range(len(texts.offsets) - 1):
                    low, high = words.offsets[k], words.offsets[k + 1]
                    counts.append(high - low)
                    found = marks[texts.first + k]
                    if not found.is_valid:
                        texts_out.append(texts_in[texts.first + k].as_py())
                        removed.append(0)
                        continue
                    gone = covered_symbols(found.as_py(), high - low, length)
                    edges = np.append(words.starts[low:high], texts.offsets[k + 1])
                    turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
                    kept = [texts.data[edges[a] : edges[b]].tobytes() for a, b in zip(turns[::2], turns[1::2])]
                    texts_out.append(b"".join(kept).decode())
                    removed.append(int(gone.sum()))
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n not in ("text", "repeated")]
            names = [n for n in batch.schema.names if n not in ("text", "repeated")]
            new = [pa.array(texts_out, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *new], [*names, "text", "n_words", "n_removed"])

    schema = ", ".join(["doc_id bigint", *(f"{kept_as[f.name]} {f.dataType.simpleString()}" for f in others)])
    cleaned = marked.mapInArrow(clean, f"{schema}, text string, n_words bigint, n_removed bigint")
    back = [F.col(new).alias(name) for name, new in kept_as.items()]
    return cleaned.select("doc_id", "text", *back, "n_words", "n_removed")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat passages of earlier documents, and a digest of the words kept."""
    prepare(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
