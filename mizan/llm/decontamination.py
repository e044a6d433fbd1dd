"""Find benchmark items in documents, with small edits.

Items and documents are sequences of lower-case words without end marks. Edit
distance is hard to search for, so the CGK random walk maps it to Hamming
distance: a pointer walks along the words and at each step stays or moves on, as
a random bit for the step and the word says, and the word under it is written
out. Sequences that differ by few edits mostly write equal words, since their
pointers soon meet again. Windows as long as an item are embedded several times,
each time with other bits; a few sampled places of the embedding form a bucket
key, and items with the same key are candidates. An exact edit distance decides.
The longer an item, the more its edits drive the pointers apart, so the number
of walks follows from the recall wanted at its length with all allowed edits.

Only windows that can hold an item are embedded: one within the allowed edits
shares a known number of word groups with it, so other places are passed over
without loss. Groups have three words, or fewer where an item is so short that
its edits could touch all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.words import Words, column, gram_hashes, mix, word_slices

EDITS = 0.2
LEAST_WORDS = 5
GROUP = 3
RECALL = 0.998
SAMPLED = 3
FEW_WALKS = 48
INDEX_WORDS = 2_000_000
CELLS_AT_ONCE = 1 << 21

_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in ".,;:!?\"')(]["]] = True
_FILTER = 1 << 20


@dataclass
class GroupTable:
    """Sorted hashes of the word groups of some items, and where they stand."""

    size: int
    groups: np.ndarray
    item: np.ndarray
    at: np.ndarray
    maybe: np.ndarray


@dataclass
class ItemIndex:
    """Items as word hashes, their word groups, and their bucket keys.
    ``plans`` has the walks and sampled places for each length of item."""

    ids: np.ndarray
    items: list[np.ndarray]
    tables: list[GroupTable]
    needed: np.ndarray
    plans: dict[int, tuple[int, int]]
    buckets: dict[int, list[int]]
    keys: np.ndarray
    edits: float


def _bare_words(words: Words) -> np.ndarray:
    ends = words.ends.copy()
    for _ in range(3):
        ends -= _MARKS[words.data[ends - 1]] & (ends - words.starts > 1)
    return words.part_hashes(words.starts, ends)


def _bits(written: np.ndarray, walks: np.ndarray, step: int) -> np.ndarray:
    return (mix(written + (walks + np.uint64(step * 1_000_003))) & np.uint64(1)).astype(np.int64)


@lru_cache(maxsize=None)
def _walks_for(length: int, edits: int) -> tuple[int, int]:
    """Walks, and places to sample in each, that find ``RECALL`` of the items
    of ``length`` words with ``edits`` edits, from how often the embeddings of
    random edited pairs agree. Long items sample fewer places, as that takes
    fewer walks."""
    chance, pairs = np.random.default_rng(length), 96
    texts = chance.integers(1, 2**63, (2, pairs, length), dtype=np.uint64)
    for item, text in zip(*texts):
        times, fresh = np.ones(length, int), np.zeros(length, bool)
        changed = chance.permutation(length)[:edits]
        times[changed] = chance.integers(0, 3, len(changed))
        fresh[changed] = True
        edited = np.repeat(item, times)
        first = (np.cumsum(times) - times)[fresh & (times > 0)]
        edited[first] = chance.integers(1, 2**63, len(first), dtype=np.uint64)
        text[:len(edited)] = edited[:length]
    walks = np.arange(32, dtype=np.uint64)
    at, equal = np.zeros((2, pairs, len(walks)), np.int64), np.zeros((pairs, len(walks)))
    for step in range(2 * length):
        written = np.where(at < length, np.take_along_axis(texts, np.minimum(at, length - 1), 2), np.uint64(0))
        equal += written[0] == written[1]
        at += _bits(written, walks, step)
    for sampled in range(SAMPLED, 0, -1):
        missed, count = 1 - ((equal / (2 * length)) ** sampled).mean(axis=1).clip(1e-4), 1
        while (missed**count).mean() > 1 - RECALL:
            count += 1 + count // 16
        if count <= FEW_WALKS:
            break
    return count, sampled


def walk_plan(length: int, edits: float) -> tuple[int, int]:
    """Walks and sampled places for items of ``length`` words; nearby lengths share one."""
    step = max(5, 1 << max(0, length.bit_length() - 2))
    length = -(-length // step) * step
    return _walks_for(length, min(length, math.ceil(edits * length)))


def bucket_keys(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                plans: dict[int, tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Window and key for each walk over each window, from the places of the
    embedding that the walk samples. Windows begin at ``starts`` and have
    ``lengths`` words; ``plans`` says how many walks a length takes."""
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for plan in sorted(set(plans.values())):
        own = np.flatnonzero(np.isin(lengths, [k for k, v in plans.items() if v == plan]))
        if not len(own):
            continue
        walks = np.arange(plan[0], dtype=np.uint64)
        at_once = max(1, CELLS_AT_ONCE // (2 * int(lengths[own].max()) * plan[0]))
        for begin in range(0, len(own), at_once):
            part = own[begin:begin + at_once]
            start, length = (x[part, None].astype(np.int64) for x in (starts, lengths))
            at = np.zeros((len(start), len(walks)), np.int64)
            written = np.empty((2 * int(length.max()), *at.shape), np.uint64)
            for step in range(len(written)):
                written[step] = np.where(at < length, hashes[np.minimum(start + at, len(hashes) - 1)], np.uint64(0))
                at += _bits(written[step], walks, step)
            key = walks * np.uint64(100_003) + length.astype(np.uint64)
            for sample in range(plan[1]):
                place = mix(walks * np.uint64(31) + length.astype(np.uint64) * np.uint64(8191) + np.uint64(sample)) % (2 * length).astype(np.uint64)
                key = mix(key * np.uint64(31) + np.take_along_axis(written, place.astype(np.int64)[None], 0)[0])
            owners.append(np.repeat(part, len(walks)))
            keys.append(key.ravel())
    return np.concatenate(owners), np.concatenate(keys)


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits between ``item`` and any part of ``text``."""
    row, places = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for n, word in enumerate(item, 1):
        after = np.minimum(row + 1, np.concatenate(([n], row[:-1] + (text != word))))
        row = np.minimum.accumulate(after - places) + places
    return int(row.min())


def build_index(ids: list[int], texts: list[str], edits: float = EDITS) -> ItemIndex:
    items, kept = [], []
    for words in word_slices(pa.array(texts, pa.string()), lower=True):
        bare = _bare_words(words)
        for r, (a, b) in enumerate(zip(words.splits[:-1], words.splits[1:])):
            if b - a >= LEAST_WORDS:
                items.append(bare[a:b])
                kept.append(ids[words.first + r])
    lengths = np.array([len(x) for x in items], np.int64)
    allowed = np.floor(edits * lengths).astype(np.int64)
    # The longest groups of which the allowed edits leave at least one.
    sizes = np.clip(lengths // (allowed + 1), 1, GROUP)
    tables = [_group_table(items, np.flatnonzero(sizes == size), int(size)) for size in np.unique(sizes)]
    plans = {int(n): walk_plan(int(n), edits) for n in np.unique(lengths)}
    buckets: dict[int, list[int]] = {}
    owners, keys = bucket_keys(np.concatenate([*items, np.zeros(1, np.uint64)]), np.cumsum(lengths) - lengths, lengths, plans)
    for i, key in zip(owners.tolist(), keys.tolist()):
        buckets.setdefault(key, []).append(i)
    return ItemIndex(np.array(kept, np.int64), items, tables, np.maximum(1, lengths - sizes + 1 - sizes * allowed), plans,
                     buckets, np.array(list(buckets), np.uint64), edits)


def _group_table(items: list[np.ndarray], members: np.ndarray, size: int) -> GroupTable:
    groups = [gram_hashes(items[i], size) for i in members]
    flat = np.concatenate(groups)
    order = np.argsort(flat, kind="stable")
    maybe = np.zeros(_FILTER, bool)
    maybe[(flat % np.uint64(_FILTER)).astype(np.int64)] = True
    return GroupTable(size, flat[order], np.repeat(members, [len(g) for g in groups])[order],
                      np.concatenate([np.arange(len(g)) for g in groups])[order], maybe)


def _windows(index: ItemIndex, hashes: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, set[tuple[int, int]]]:
    """Rows, lengths and starts of the windows that can hold an item, and
    the pairs of row and item for which there are any."""
    lengths = np.array([len(x) for x in index.items], np.int64)
    found, pairs = [np.zeros((3, 0), np.int64)], set()
    for table in index.tables:
        groups = gram_hashes(hashes, table.size)
        hits = np.flatnonzero(table.maybe[(groups % np.uint64(_FILTER)).astype(np.int64)] & (words.room[:len(groups)] >= table.size))
        low, high = (np.searchsorted(table.groups, groups[hits], side) for side in ("left", "right"))
        counts = high - low
        places = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        hits, item = np.repeat(hits, counts), table.item[places]
        row = words.rows[hits]
        _, where, shared = np.unique(row * len(lengths) + item, return_inverse=True, return_counts=True)
        enough = shared[where] >= index.needed[item]
        row, item = row[enough], item[enough]
        starts = np.clip(hits[enough] - table.at[places[enough]], words.splits[row], None)
        found.append(np.stack((row, lengths[item], starts)))
        pairs.update(zip(row.tolist(), item.tolist()))
    rows, lengths, starts = np.unique(np.concatenate(found, axis=1), axis=1)
    return rows, lengths, starts, pairs


def _leaks(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, row_keys, out = column(batch, "doc_id"), column(batch, "row_key").to_numpy(), []
            for words in word_slices(column(batch, "text"), lower=True):
                hashes = _bare_words(words)
                rows, lengths, starts, pairs = _windows(index, hashes, words)
                candidates: dict[tuple[int, int], set[int]] = {}
                owners, keys = bucket_keys(hashes, starts, lengths, index.plans)
                same = np.isin(keys, index.keys)
                for k, key in zip(owners[same].tolist(), keys[same].tolist()):
                    for i in index.buckets[key]:
                        if (int(rows[k]), i) in pairs:
                            candidates.setdefault((int(rows[k]), i), set()).add(int(starts[k]))
                for (row, i), places in candidates.items():
                    item, best = index.items[i], None
                    allowed = math.floor(index.edits * len(item))
                    for start in sorted(places):
                        begin = max(int(words.splits[row]), start - allowed)
                        end = min(int(words.splits[row + 1]), start + len(item) + allowed)
                        distance = edit_distance(item, hashes[begin:end])
                        if best is None or distance < best[0]:
                            best = distance, start - int(words.splits[row])
                        if not distance:
                            break
                    if best[0] <= allowed:
                        out.append((ids[words.first + row].as_py(), int(row_keys[words.first + row]), int(index.ids[i]), best[1], best[0], len(item)))
            names = ["doc_id", "row_key", "item_id", "first_word", "edits", "item_words"]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 6)], names)

    return run


def find_leaks(docs: DataFrame, items: DataFrame, edits: float = EDITS) -> DataFrame:
    """Benchmark items that documents hold with at most ``edits`` of the
    item's words changed, left out or added. Exact copies are always found,
    and about ``RECALL`` of those with all the edits allowed.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``items`` (all ids bigint). Returns ``doc_id``,
    ``row_key`` (hash of id and text), ``item_id``, ``first_word`` (near where it starts), ``edits`` and ``item_words``, one row for each pair;
    repeated rows give repeated pairs. Null texts, items without id and items
    under five words match nothing. Items are searched for in sets of about
    ``INDEX_WORDS`` words, one pass over the documents each, so the index that
    goes to every task is bounded however large the benchmark is.
    """
    items = items.where("item_id is not null and text is not null").select("item_id", "text")
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(words / 5 / INDEX_WORDS))
    found = None
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").toPandas()
        index = build_index(own["item_id"].tolist(), own["text"].tolist(), edits)
        leaks = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(
            _leaks(index), "doc_id bigint, row_key bigint, item_id bigint, first_word bigint, edits bigint, item_words bigint")
        found = leaks if found is None else found.union(leaks)
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, to keep them out of training."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
