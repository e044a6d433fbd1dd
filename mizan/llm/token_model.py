"""A log-bilinear language model with exactly normalised probabilities.

The vector of the two words before a token is compared with the vector of the
token. Frequent words have vectors of their own, the more the larger the
vocabulary is; all others share one with the words of the same ending, and
within such a class follow their counts. So every possible word has a
probability. As context, only the most frequent words count by themselves and
all others by their ending, so the table of normalisers has a fixed size.

Training is noise-contrastive: the model learns to tell real tokens from noise
drawn by frequency, without summing over the vocabulary. Every task trains on
its part of the corpus, from parameters that are then averaged; this repeats for
a few rounds, which share out the tokens so that each is learned from once.
Counts cover the whole corpus. For scoring, matrix products give
the normaliser of every pair of context words once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.graph import saved
from mizan.llm.words import Words, column, word_slices

LEAST_ENTRIES = 1024
ENDINGS = 128
CONTEXTS = 1024
COUNT_TABLE = 1 << 18
WIDTH = 24
NOISE = 128
BATCH = 2048
ROUNDS = 3
START, END = 0, 1


@dataclass
class Vocabulary:
    """Counts of the most frequent words (by ascending hash) with their
    entries, the entry that stands for each entry as context, log10 of each
    ending's mass, and the totals of the corpus."""

    words: np.ndarray
    counts: np.ndarray
    entries: np.ndarray
    contexts: np.ndarray
    ending_mass: np.ndarray
    chances: np.ndarray
    tokens: int
    types: int
    ends: int


def _endings(words: Words) -> np.ndarray:
    return (words.part_hashes(np.maximum(words.starts, words.ends - 3), words.ends) % np.uint64(ENDINGS)).astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_slices(column(batch, "text"), lower=True):
            values, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(_endings(words)[at].astype(np.int32)), pa.array(counts)], ["word", "ending", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a hash), ``ending`` and ``n`` of every word in ``docs``."""
    return docs.select("text").mapInArrow(_word_counts, "word bigint, ending int, n bigint").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n"))


def entries_for(types: int) -> int:
    """Vectors for a vocabulary of ``types`` words. They grow with its square
    root, as every task holds them all."""
    return max(LEAST_ENTRIES, 2 * math.isqrt(types))


def build_vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    """The bounded tables that every task needs, from the counts of all words.
    Words are listed by bands of frequency, as far as whole bands fit."""
    band = F.floor(8 * F.log2("n"))
    bands = counts.groupBy(band.alias("band")).count().orderBy(F.desc("band")).toPandas()
    fitting = bands["band"][bands["count"].cumsum() <= COUNT_TABLE]
    top = counts.where(band >= int(fitting.min())).toPandas() if len(fitting) else counts.limit(0).toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
    n, types = np.zeros(ENDINGS), np.zeros(ENDINGS)
    n[sums["ending"]], types[sums["ending"]] = sums["n"], sums["types"]
    tokens, distinct = int(n.sum()) + documents, int(types.sum()) + (documents > 0)
    size = entries_for(distinct)
    own = top[:size - ENDINGS - 2]
    n -= np.bincount(own["ending"], weights=own["n"], minlength=ENDINGS)
    types -= np.bincount(own["ending"], minlength=ENDINGS)
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    entries = np.full(len(top), -1)
    entries[:len(own)] = np.arange(len(own)) + 2 + ENDINGS
    # Entries go by falling frequency, so the first ones are the most frequent words.
    contexts = np.arange(size)
    rarer = own["ending"].to_numpy(np.int64)[max(CONTEXTS - ENDINGS - 2, 0):]
    contexts[CONTEXTS:CONTEXTS + len(rarer)] = 2 + rarer
    contexts[CONTEXTS + len(rarer):] = START
    order = np.argsort(hashes)
    chances = np.concatenate(([0, documents], n, own["n"], np.zeros(size - ENDINGS - 2 - len(own))))
    # An entry that can't follow anything gets next to no chance.
    chances = np.maximum(chances, [1e-9, 0.5] + [0.5] * ENDINGS + [1e-9] * (size - ENDINGS - 2))
    return Vocabulary(hashes[order], top["n"].to_numpy()[order], entries[order], contexts, np.log10(n + types + 1),
                      chances / chances.sum(), tokens, distinct, documents)


def _look_up(vocabulary: Vocabulary, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count (-1: not in the table) and entry of each word."""
    if not len(vocabulary.words):
        return np.full(len(words.hashes), -1), 2 + _endings(words)
    at = np.minimum(np.searchsorted(vocabulary.words, words.hashes), len(vocabulary.words) - 1)
    known = vocabulary.words[at] == words.hashes
    entries = np.where(known, vocabulary.entries[at], -1)
    return np.where(known, vocabulary.counts[at], -1), np.where(entries < 0, 2 + _endings(words), entries)


def _sequence(words: Words, entries: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a slice, each text closed by an end, with the contexts one and
    two before, and the row of each token."""
    rows = np.arange(words.last - words.first)
    tokens = np.full(len(entries) + len(rows), END)
    tokens[np.arange(len(entries)) + words.rows] = entries
    first = words.splits[:-1] + rows
    before = np.concatenate(([START], contexts[tokens[:-1]]))
    before[first] = START
    earlier = np.concatenate(([START], before[:-1]))
    earlier[first] = START
    return tokens, before, earlier, np.repeat(rows, np.diff(words.splits) + 1)


def _add_rows(total: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    # Short integers are sorted in linear time.
    order = np.argsort(at.astype(np.uint16) if len(total) <= 1 << 16 else at, kind="stable")
    begins = np.flatnonzero(np.concatenate(([True], np.diff(at[order]) > 0)))
    total[at[order][begins]] += np.add.reduceat(values[order], begins)


def train_batch(parameters: np.ndarray, squares: np.ndarray, chances: np.ndarray, tokens: np.ndarray,
                before: np.ndarray, earlier: np.ndarray, noise: np.ndarray, rate: float = 0.03) -> None:
    """One noise-contrastive step on a batch that shares its noise words.
    ``parameters`` has a row per entry: the vector as the word before, as the
    word two before, as the token, and the token's bias."""
    near, far, own = (slice(k * WIDTH, (k + 1) * WIDTH) for k in range(3))
    biased = slice(2 * WIDTH, None)
    context = parameters[before, near] + parameters[earlier, far]
    offset = np.log(len(noise) * chances).astype(parameters.dtype)
    real = (context * parameters[tokens, own]).sum(1) + parameters[tokens, -1] - offset[tokens]
    false = context @ parameters[noise, own].T + parameters[noise, -1] - offset[noise]
    real, false = 1 / (1 + np.exp(-np.clip(real, -30, 30))) - 1, 1 / (1 + np.exp(-np.clip(false, -30, 30)))
    slope = np.zeros_like(parameters)
    pull = real[:, None] * parameters[tokens, own] + false @ parameters[noise, own]
    for at, part, values in ((before, near, pull), (earlier, far, pull),
                             (tokens, biased, np.column_stack((real[:, None] * context, real))),
                             (noise, biased, np.column_stack((false.T @ context, false.sum(0))))):
        _add_rows(slope[:, part], at, values)
    touched = np.zeros(len(parameters), bool)
    for at in (before, earlier, tokens, noise):
        touched[at] = True
    touched = np.flatnonzero(touched)
    slope = slope[touched] / len(tokens)
    squares[touched] += slope**2
    parameters[touched] -= rate * slope / np.sqrt(squares[touched] + 1e-10)


def _train(vocabulary, parameters: np.ndarray, turn: int, rounds: int):
    """Learn from every token whose place in its text falls to this turn."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own, squares = vocabulary.value, parameters.astype(np.float32), np.zeros(parameters.shape, np.float32)
        chance, held, seen = np.random.default_rng(turn), [], 0
        for batch in batches:
            for words in word_slices(column(batch, "text"), lower=True):
                tokens, before, earlier, rows = _sequence(words, _look_up(known, words)[1], known.contexts)
                places = np.arange(len(tokens)) - (words.splits[:-1] + np.arange(len(words.splits) - 1))[rows]
                use = chance.permutation(np.flatnonzero(places % rounds == turn))
                held.append(np.stack((tokens[use], before[use], earlier[use])))
                if sum(x.shape[1] for x in held) >= BATCH:
                    ready = np.concatenate(held, axis=1)
                    for k in range(0, ready.shape[1], BATCH):
                        train_batch(own, squares, known.chances, *ready[:, k:k + BATCH],
                                    chance.choice(len(own), NOISE, p=known.chances))
                    seen, held = seen + ready.shape[1], []
        if held and (ready := np.concatenate(held, axis=1)).shape[1]:
            train_batch(own, squares, known.chances, *ready, chance.choice(len(own), NOISE, p=known.chances))
            seen += ready.shape[1]
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(own), dtype=np.int32)), pa.array(np.full(len(own), float(seen))), *map(pa.array, own.T.astype(float))],
                ["entry", "seen", *(f"p{k}" for k in range(own.shape[1]))])

    return run


def train_model(docs: DataFrame, vocabulary, chances: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Parameters after ``rounds`` of training, which learn from every token once.
    ``vocabulary`` is a broadcast :class:`Vocabulary`."""
    parameters = np.random.default_rng(5).normal(0, 0.1, (len(chances), 3 * WIDTH + 1))
    parameters[:, -1] = np.log(chances)
    names = [f"p{k}" for k in range(parameters.shape[1])]
    for turn in range(rounds):
        trained = docs.select("text").mapInArrow(
            _train(vocabulary, parameters, turn, rounds), "entry int, seen double, " + ", ".join(f"{n} double" for n in names))
        mean = trained.groupBy("entry").agg(*((F.sum(F.col(n) * F.col("seen")) / F.sum("seen")).alias(n) for n in names))
        rows = mean.toPandas().sort_values("entry")
        if len(rows):
            parameters = rows[names].to_numpy()
    return parameters


def _normalisers(shared):
    """Log sum over all tokens for each word before with every word two before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far, token, bias = shared.value
        behind = np.exp(token @ far.T)
        for batch in batches:
            for at in np.array_split(batch.column(0).to_numpy(), -(-batch.num_rows // 256)):
                sums = np.log(np.exp(near[at] @ token.T + bias) @ behind)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([x.tobytes() for x in sums], pa.binary())], ["id", "sums"])

    return run


def _score(vocabulary, tables, normalisers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (near, far, token, bias), sums = vocabulary.value, tables.value, normalisers.value
        for batch in batches:
            for words in word_slices(column(batch, "text"), lower=True):
                counts, entries = _look_up(known, words)
                tokens, before, earlier, rows = _sequence(words, entries, known.contexts)
                fit = np.einsum("ij,ij->i", near[before] + far[earlier], token[tokens])
                logs = (fit + bias[tokens] - sums[before, earlier]) / np.log(10)
                size, owner = words.last - words.first, words.rows
                add = lambda at, values: np.bincount(at, weights=values, minlength=size).astype(float)
                listed = np.log10(np.maximum(counts, 0) + 1.0)
                shared = entries < 2 + ENDINGS
                score = add(rows, logs) + add(owner[shared], (listed - known.ending_mass[np.minimum(entries, ENDINGS + 1) - 2])[shared])
                rare = np.flatnonzero(counts < 0)
                splits = np.searchsorted(rare, words.splits).astype(np.int32)
                part = batch.slice(words.first, size)
                yield pa.RecordBatch.from_arrays(
                    [column(part, "doc_id"), pa.array(np.diff(words.splits) + 1), pa.array(add(owner, counts > 0).astype(np.int64)),
                     pa.array(add(owner, listed)), pa.array(score),
                     pa.ListArray.from_arrays(splits, pa.array(words.hashes[rare].view(np.int64)))],
                    ["doc_id", "n_tokens", "n_listed", "count_logs", "score", "rare"])

    return run


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` under a model of ``training``.

    Reads ``doc_id`` and ``text``, folding A-Z. A text is its words and one
    end; null and empty texts are an end alone. Returns one row per input row:
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score``
    (the model). Repeated rows score the same. Without training rows, every
    token is unknown. Words beyond the table of the most frequent ones get
    their counts by a join, so none is left out.
    """
    context = docs.sparkSession.sparkContext
    counts = saved(count_words(training))
    vocabulary = build_vocabulary(counts, training.count())
    shared = context.broadcast(vocabulary)
    parameters = train_model(training, shared, vocabulary.chances)
    parts = np.split(parameters.astype(np.float32), [WIDTH, 2 * WIDTH, 3 * WIDTH], axis=1)
    size = min(CONTEXTS, len(parameters))
    tables = context.broadcast((parts[0][:size], parts[1][:size], parts[2], parts[3][:, 0]))
    sums = np.empty((size, size), np.float32)
    for row in docs.sparkSession.range(size).mapInArrow(_normalisers(tables), "id bigint, sums binary").collect():
        sums[row["id"]] = np.frombuffer(row["sums"], np.float32)
    normalisers = context.broadcast(sums)
    # Row numbers are stable on a saved table.
    scored = saved(docs.select("doc_id", "text").mapInArrow(
        _score(shared, tables, normalisers), "doc_id bigint, n_tokens bigint, n_listed bigint, count_logs double, score double, rare array<bigint>"
    )).withColumn("row", F.monotonically_increasing_id())
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts.select("word", "n"), "word").groupBy("row")
            .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    ends, found, logs = vocabulary.ends, F.coalesce("rare_known", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_listed") + found + int(ends > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("count_logs") + logs + float(np.log10(ends + 1))
         - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.types + 1))).alias("base_score"),
        (F.col("score") + logs).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, learned from six sevenths of them, so
    that the rest shows what the model is worth beside word frequencies."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
