"""Removal of word passages that occur more than once in a corpus.

A stretch of ``window`` words is a repeat if the same words also start somewhere
else, in the same document or another. Stretches are counted by fingerprint over
the whole corpus, and repeated ones that meet or overlap are joined to one
duplicate span. So every word of a repeat of at least ``window`` words is found,
without parsing each document against all others.

Counting takes three steps:

1. Each document gives anchors: the smallest hashes of short word groups, so
   that equal stretches always hold equal anchors (about one word in fourteen).
2. Counting anchors shows which occur once. Only stretches around the other
   anchors can repeat, and only their fingerprints are counted.
3. A fingerprint counted once names the single place that it comes from. All
   other looked-up stretches repeat.

Both counts are sums by key with partial sums before the shuffle, and what
goes back to a document is what occurs once, so a passage shared by a third
of the corpus costs no more in any task than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.words import (LARGEST, Words, column, gram_hashes, int_lists, sliding, word_slices)

WINDOW = 35
ANCHOR = 8


def _anchor_minima(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group hash at each word, smallest group hash of the stretch that starts
    there, and whether a whole stretch starts there."""
    n = len(words.hashes)
    groups, smallest, whole = np.full(n, LARGEST), np.zeros(n, np.uint64), words.room >= window
    groups[:max(0, n - anchor + 1)] = gram_hashes(words.hashes, anchor)
    found = sliding(groups, window - anchor + 1, np.minimum)
    smallest[:len(found)] = found
    smallest[~whole] = 0
    return groups, smallest, whole


def _anchors(window: int, anchor: int):
    """Every word group that is the smallest of some whole stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = column(batch, "row_key").to_numpy()
            for words in word_slices(column(batch, "text")):
                groups, smallest, _ = _anchor_minima(words, window, anchor)
                reach = window - anchor
                largest = sliding(np.concatenate((np.zeros(reach, np.uint64), smallest)), reach + 1, np.maximum)
                at = np.flatnonzero((largest == groups) & (largest > 0))
                rows = words.rows[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups[at].view(np.int64)), pa.array(keys[words.first + rows]),
                     pa.array((at - words.splits[rows]).astype(np.int32))], ["mark", "row_key", "at"])

    return run


def _lone(lists: tuple[np.ndarray, np.ndarray], words: Words) -> np.ndarray:
    """Word positions within the slice that a list column names."""
    values, splits = lists
    own = splits[words.first:words.last + 1]
    return values[own[0]:own[-1]] + np.repeat(words.splits[:-1], np.diff(own))


def _repeatable(words: Words, lone_anchors: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Whether a whole stretch starts at each word whose anchor occurs elsewhere too."""
    groups, smallest, whole = _anchor_minima(words, window, anchor)
    lone = np.full(len(groups), LARGEST)
    lone[lone_anchors] = groups[lone_anchors]
    found = sliding(lone, window - anchor + 1, np.minimum)
    whole[:len(found)] &= found != smallest[:len(found)]
    return whole


def _stretches(window: int, anchor: int):
    """Fingerprints of the stretches that may repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lone = column(batch, "row_key").to_numpy(), int_lists(column(batch, "lone_anchors"))
            for words in word_slices(column(batch, "text")):
                at = np.flatnonzero(_repeatable(words, _lone(lone, words), window, anchor))
                rows = words.rows[at]
                marks = gram_hashes(words.hashes, window)[at] if len(at) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks.view(np.int64)), pa.array(keys[words.first + rows]),
                     pa.array((at - words.splits[rows]).astype(np.int32))], ["mark", "row_key", "at"])

    return run


def factors(repeats: np.ndarray, splits: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Duplicate spans from the words at which a repeated stretch starts:
    first word and end of each. Stretches that meet or overlap are joined."""
    at = np.flatnonzero(repeats)
    if not len(at):
        return at, at
    row = np.searchsorted(splits, at, "right")
    new = np.concatenate(([True], (at[1:] > at[:-1] + window) | (row[1:] != row[:-1])))
    return at[new], at[np.concatenate((new[1:], [True]))] + window


def _cut(window: int, anchor: int):
    """Documents without their duplicate spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column(batch, "text")
            lone = int_lists(column(batch, "lone_anchors"))
            lone_stretches = int_lists(column(batch, "lone_stretches"))
            for words in word_slices(texts):
                repeats = _repeatable(words, _lone(lone, words), window, anchor)
                repeats[_lone(lone_stretches, words)] = False
                begin, end = factors(repeats, words.splits, window)
                cuts = np.searchsorted(begin, words.splits)
                kept, spans, removed = [], [], []
                for r in range(words.last - words.first):
                    own, last = words.splits[r], words.splits[r + 1]
                    edges = [(int(b), int(e)) for b, e in zip(begin[cuts[r]:cuts[r + 1]], end[cuts[r]:cuts[r + 1]])]
                    parts, done = [], own
                    for b, e in [*edges, (last, last)]:
                        if b > done:
                            parts += words.data[words.starts[done]:words.ends[b - 1]].tobytes().split()
                        done = e
                    kept.append(b" ".join(parts).decode())
                    spans.append([{"first_word": b - own, "end_word": e - own} for b, e in edges])
                    removed.append(sum(e - b for b, e in edges))
                part = batch.slice(words.first, words.last - words.first)
                extra = [pa.array(np.diff(words.splits)), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                         pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])))]
                yield pa.RecordBatch.from_arrays([column(part, "doc_id"), column(part, "row_key"), *extra],
                                                 ["doc_id", "row_key", "n_words", "n_removed", "kept_text", "spans"])

    return run


def _occurring_once(marks: DataFrame, name: str) -> DataFrame:
    """Places, by document, of the marks that occur once in the corpus."""
    once = marks.groupBy("mark").agg(F.count("*").alias("n"), F.min("row_key").alias("row_key"), F.min("at").alias("at"))
    return once.filter("n = 1").groupBy("row_key").agg(F.collect_list("at").alias(name))


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Each document without the words of any ``window``-word stretch that
    also starts anywhere else in ``docs``, the same document included.

    Reads ``doc_id`` (a bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``row_key`` (hash of id and
    text), ``n_words``, ``n_removed``,
    ``kept_text`` (kept words joined by one space) and ``spans`` (word ranges
    that were cut). Null and empty texts have no words and keep an empty text;
    repeated rows are copies of each other, so both lose their stretches; a
    document shorter than the window is kept whole.
    """
    if not 0 < anchor <= window:
        raise ValueError("anchor must lie between 1 and window")
    place = "mark bigint, row_key bigint, at int"
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    anchors = keyed.select("row_key", "text").mapInArrow(_anchors(window, anchor), place)
    marked = keyed.join(_occurring_once(anchors, "lone_anchors"), "row_key", "left")
    stretches = marked.mapInArrow(_stretches(window, anchor), place)
    return marked.join(_occurring_once(stretches, "lone_stretches"), "row_key", "left").mapInArrow(
        _cut(window, anchor),
        "doc_id bigint, row_key bigint, n_words bigint, n_removed bigint, kept_text string, "
        "spans array<struct<first_word: bigint, end_word: bigint>>")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 35 words and
    more are cut, as a digest that lets two corpus versions be compared."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans")
