"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Each of several independent trees
branches all documents recursively: a node picks one of the documents' minwise
tokens, at times a second one, and documents with the same token go to the same
child. At threshold t a node picks 1/t tokens on average, so a pair of
similarity t keeps meeting in one child a level on average, while less similar
pairs part. The nodes at the last level are small and compared exhaustively on
sketches of the minwise tokens; the number of trees follows from the recall
wanted. Documents that may be similar are then compared on their full sets.

Documents with equal sets are one entry throughout. Nodes and groups too large
for one task are cut into blocks, and every pair of blocks is compared in a task
of its own. A comparison returns one row per document with the group it fell
into, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.graph import connected_components, saved
from mizan.llm.words import Words, column, gram_hashes, mix, word_slices

SHINGLE = 5
PERCENT = 80
RECALL = 0.9995
TOKENS = 128
DEPTH = 4
NODE_BLOCK = 1000
GROUP_SHINGLES = 1_000_000

_FAMILY = np.random.default_rng(7).integers(1, 2**63, TOKENS, dtype=np.uint64) | np.uint64(1)


def trees_needed(similarity: float, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Trees after which a pair of that similarity has met in a last node of
    at least one with the wanted probability."""
    second = 1 / similarity - 1
    part = 0.0
    for _ in range(depth):
        lost = 1 - similarity + similarity * part
        part = (1 - second) * lost + second * lost * lost
    return math.ceil(math.log(1 - recall) / math.log(part)) if part > 0 else 1


def least_estimate(similarity: float) -> float:
    """Share of equal sketch entries under which a pair of that similarity is
    next to never found (3.5 standard deviations)."""
    return similarity - 3.5 * math.sqrt(similarity * (1 - similarity) / TOKENS)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted shingle hashes of each row, one row after the other,
    and the splits between rows. Fewer words than ``size`` are one shingle."""
    grams = gram_hashes(words.hashes, size)
    sets, counts = [], []
    for a, b in zip(words.splits[:-1], words.splits[1:]):
        own = grams[a:b - size + 1] if b - a >= size else gram_hashes(words.hashes[a:b], int(b - a)) if b > a else grams[:0]
        own = np.unique(own)
        sets.append(own)
        counts.append(len(own))
    return np.concatenate(sets), np.concatenate(([0], np.cumsum(counts)))


def last_nodes(tokens: np.ndarray, trees: int, depth: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and node of every place that rows reach at the last level."""
    rows = np.tile(np.arange(len(tokens)), trees)
    paths = np.repeat(mix(np.arange(1, trees + 1, dtype=np.uint64)), len(tokens))
    more = np.uint64(int((1 / similarity - 1) * 2**32))
    for _ in range(depth):
        pick = mix(paths)
        again = (mix(pick) >> np.uint64(32)) < more
        rows, paths = np.concatenate((rows, rows[again])), np.concatenate((paths, paths[again]))
        pick = np.concatenate((pick, mix(pick[again] + np.uint64(1)))) % np.uint64(TOKENS)
        paths = mix(paths * np.uint64(31) + mix(tokens[rows, pick.astype(np.int64)] + pick))
    return rows, paths


def _entries(size: int, trees: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(column(batch, "text"), lower=True):
                shingles, splits = shingle_sets(words, size)
                counts = np.diff(splits)
                full = np.flatnonzero(counts)
                at = splits[:-1][full]
                tokens = np.zeros((len(counts), TOKENS), np.uint64)
                keys = np.zeros(len(counts), np.uint64)
                if len(full):
                    for k in range(TOKENS):
                        tokens[full, k] = np.minimum.reduceat(shingles * _FAMILY[k], at)
                    keys[full] = mix(np.add.reduceat(mix(shingles), at) + counts[full].astype(np.uint64))
                rows, nodes = last_nodes(tokens[full], trees, DEPTH, similarity)
                order = np.argsort(rows, kind="stable")
                per_row = np.zeros(len(counts), np.int32)
                per_row[full] = np.bincount(rows, minlength=len(full))
                part = batch.slice(words.first, words.last - words.first)
                sketches = mix(tokens).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [column(part, "doc_id"), column(part, "row_key"), pa.array(counts), pa.array(keys.view(np.int64)),
                     pa.array([s.tobytes() for s in sketches], pa.binary()),
                     pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(per_row))).astype(np.int32),
                                              pa.array(nodes[order].view(np.int64)))],
                    ["doc_id", "row_key", "n_shingles", "set_key", "sketch", "nodes"])

    return run


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = column(batch, key).to_numpy()
        if held and column(held[0], key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def lowest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For entries 0 to n-1 with links a-b, the lowest entry that each reaches."""
    labels = np.arange(n)
    while True:
        least = np.minimum(labels[a], labels[b])
        after = labels.copy()
        for end in (a, b):
            np.minimum.at(after, end, least)
            np.minimum.at(after, labels[end], least)
        after = after[after]
        if (after == labels).all():
            return labels
        labels = after


def _table_column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().to_numpy(zero_copy_only=False)


def _sketch_matrix(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)


def _alike(sketches: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether pairs may reach the similarity, by set sizes and sketches."""
    fits = np.minimum(sizes[a], sizes[b]) >= similarity * np.maximum(sizes[a], sizes[b])
    at = np.flatnonzero(fits)
    for k in range(0, len(at), 50_000):
        some = at[k:k + 50_000]
        fits[some] = (sketches[a[some]] == sketches[b[some]]).mean(axis=1) >= least_estimate(similarity)
    return fits


def _loose_links(similarity: float):
    """Groups of each node's entries that may be similar, as links to the first of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task_key"):
            group, entry = _table_column(table, "task_key"), _table_column(table, "set_key")
            block, sizes, sketches = _table_column(table, "block"), _table_column(table, "n_shingles"), _sketch_matrix(table)
            inner, found = _table_column(table, "inner"), []
            left, step = np.arange(len(group)), 0
            while True:
                step += 1
                left = left[left + step < len(group)]
                left = left[group[left] == group[left + step]]
                if not len(left):
                    break
                pairs = left[inner[left] | (block[left] != block[left + step])]
                found.append((pairs := pairs[_alike(sketches, sizes, pairs, pairs + step, similarity)], pairs + step))
            if found:
                labels = lowest_labels(len(group), *(np.concatenate(x) for x in zip(*found)))
                moved = np.flatnonzero(labels != np.arange(len(labels)))
                yield pa.RecordBatch.from_arrays([pa.array(entry[moved]), pa.array(entry[labels[moved]])], ["a", "b"])

    return run


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            for words in word_slices(column(batch, "text"), lower=True):
                shingles, splits = shingle_sets(words, size)
                part = batch.slice(words.first, words.last - words.first)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in keep),
                     pa.array([shingles[a:b].tobytes() for a, b in zip(splits[:-1], splits[1:])], pa.binary())],
                    [*(part.schema.names[i] for i in keep), "shingles"])

    return run


def _sure_links(percent: int):
    """Groups of each task's entries connected by true similarity, as links to the first of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task_key"):
            group, entry = _table_column(table, "task_key"), _table_column(table, "set_key")
            block, sizes, sketches = _table_column(table, "block"), _table_column(table, "n_shingles"), _sketch_matrix(table)
            inner, sets = _table_column(table, "inner"), table.column("shingles").to_pylist()
            begins = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            out_a, out_b = [], []
            for begin, end in zip(begins, [*begins[1:], len(group)]):
                codes = np.unique(np.frombuffer(b"".join(sets[begin:end]), np.uint64), return_inverse=True)[1]
                splits = np.concatenate(([0], np.cumsum(sizes[begin:end])))
                own = [codes[a:b] for a, b in zip(splits[:-1], splits[1:])]
                seen = np.zeros(int(codes.max(initial=-1)) + 1, bool)
                labels = np.arange(begin, end)
                for i in range(begin, end):
                    rest = np.arange(i + 1, end)
                    rest = rest[labels[i + 1 - begin:] != labels[i - begin]]
                    rest = rest[inner[rest] | (block[rest] != block[i])]
                    rest = rest[_alike(sketches, sizes, np.full(len(rest), i), rest, percent / 100)]
                    seen[own[i - begin]] = True
                    for j in rest:
                        if labels[j - begin] != labels[i - begin]:
                            shared = int(np.count_nonzero(seen[own[j - begin]]))
                            if 100 * shared >= percent * (int(sizes[i]) + int(sizes[j]) - shared):
                                pair = labels[i - begin], labels[j - begin]
                                labels[labels == max(pair)] = min(pair)
                    seen[own[i - begin]] = False
                moved = np.flatnonzero(labels != np.arange(begin, end))
                out_a.append(entry[begin + moved])
                out_b.append(entry[labels[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out_a)), pa.array(np.concatenate(out_b))], ["a", "b"])

    return run


def _compared(members: DataFrame, group: str, blocks: str, compare: Callable, columns: list[str]) -> DataFrame:
    """Run ``compare`` over each group, or over each pair of blocks of a large one."""
    tasks = (members.withColumn("blocks", F.expr(blocks)).withColumn("block", F.expr("int(pmod(set_key, blocks))"))
             .withColumn("other", F.explode(F.expr("sequence(0, int(blocks) - 1)")))
             .withColumn("inner", F.expr("block = other"))
             .withColumn("task_key", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))))
    # Pairs inside a block are compared in the block's own task only.
    return (tasks.select("task_key", "block", "inner", *columns).repartition("task_key")
            .sortWithinPartitions("task_key").mapInArrow(compare, "a bigint, b bigint"))


def near_duplicate_classes(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT,
                           recall: float = RECALL) -> DataFrame:
    """Documents grouped by shingle sets whose Jaccard similarity is at least
    ``percent`` per cent, directly or over other documents.

    Reads ``doc_id`` (a bigint) and ``text``; A-Z are folded. Returns one row
    per input row: ``doc_id``, ``row_key`` (hash of id and text), ``n_shingles``, ``component_id`` (smallest
    doc_id reached, its own included), ``class_key`` (the same for all rows of a
    class, whatever their ids; null without shingles) and ``kept`` (true for that document).
    Null and empty texts have no shingles and are linked with nothing; repeated
    rows fall into one class; rows without doc_id take part, and a class of
    only such rows has a null id. ``recall`` holds for a pair right at the
    threshold; more similar pairs are missed less often.
    """
    similarity = percent / 100
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    entries = saved(rows.mapInArrow(
        _entries(shingle, trees_needed(similarity, recall=recall), similarity),
        "doc_id bigint, row_key bigint, n_shingles bigint, set_key bigint, sketch binary, nodes array<bigint>"))
    sets = saved(entries.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"), F.first("nodes").alias("nodes")))
    places = sets.select("set_key", F.explode(F.array_distinct("nodes")).alias("node"))
    shared = places.groupBy("node").agg(F.count("*").alias("members")).where("members > 1")
    members = places.join(shared, "node").join(sets.select("set_key", "n_shingles", "sketch"), "set_key")
    loose = connected_components(_compared(
        members, "node", f"ceil(members / {NODE_BLOCK})", _loose_links(similarity), ["set_key", "n_shingles", "sketch"]))
    groups = sets.select("set_key", "row_key", "n_shingles", "sketch").join(
        loose.withColumnRenamed("node", "set_key"), "set_key")
    sizes = groups.groupBy("root").agg(F.sum("n_shingles").alias("total"))
    texts = rows.select("row_key", "text").join(groups.join(sizes, "root"), "row_key").dropDuplicates(["set_key"])
    full = texts.drop("row_key").select("root", "total", "set_key", "n_shingles", "sketch", "text").mapInArrow(
        _shingles(shingle), "root bigint, total bigint, set_key bigint, n_shingles bigint, sketch binary, shingles binary")
    classes = connected_components(_compared(
        full, "root", f"ceil(total / {GROUP_SHINGLES})", _sure_links(percent), ["set_key", "n_shingles", "sketch", "shingles"]))
    rooted = sets.select("set_key", "first_id").join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
    rooted = rooted.select("set_key", "first_id", F.coalesce("root", "set_key").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("set_key", F.col("root").alias("class_key"), "component_id")
    return (entries.select("doc_id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(named, "set_key", "left")
            .select("doc_id", "row_key", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id"), "class_key")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, by three-word shingles and
    a similarity of 85 per cent, to keep one document of each class."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=3, percent=85)
