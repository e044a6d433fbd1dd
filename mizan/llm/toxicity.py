"""Toxicity scores from a counterfactually regularised classifier.

A logistic regression over words and word beginnings learns from labelled
documents. Terms that name groups of people are features of their own. For
every labelled document that holds one, the same document with the term
swapped for another of its set is compared, and the fit penalises any change
of the score. So a neutral mention of a group is not held against a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.words import Words, column, hash_word, mix, word_slices

# Sets of terms that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals"), ("immigrant", "refugee", "foreigner", "local"),
    ("disabled", "deaf", "blind"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "flüchtlinge"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("inmigrantes", "refugiados"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("immigrés", "réfugiés"),
)
SAMPLE_ROWS = 20_000
FEATURES = 4096
BEGINNINGS = (4, 5)
THRESHOLD = 0.7

_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in ".,;:!?\"')(]["]] = True


@dataclass
class ToxicityModel:
    """Feature hashes in ascending order with their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    terms: np.ndarray


def _features(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of a slice, by row: words without end
    marks, and the beginnings of longer words that aren't identity terms."""
    ends = words.ends.copy()
    for _ in range(3):
        ends -= _MARKS[words.data[ends - 1]] & (ends - words.starts > 1)
    whole, rows = words.part_hashes(words.starts, ends), words.rows
    found, owners = [whole], [rows]
    free = ~np.isin(whole, terms)
    for length in BEGINNINGS:
        longer = np.flatnonzero(free & (ends - words.starts > length))
        starts = words.starts[longer]
        found.append(mix(words.part_hashes(starts, starts + length) + np.uint64(length)))
        owners.append(rows[longer])
    rows, found = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
    return rows[new], found[new]


def _document_counts(terms: np.ndarray):
    """Toxic and other documents that hold each feature, summed per slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = column(batch, "toxic").to_numpy()
            for words in word_slices(column(batch, "text"), lower=True):
                rows, found = _features(words, terms)
                values, places = np.unique(found, return_inverse=True)
                bad = np.bincount(places, weights=toxic[words.first + rows], minlength=len(values)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(bad), pa.array(np.bincount(places, minlength=len(values)) - bad)],
                    ["feature", "bad", "good"])

    return run


def _places(features: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``found`` are known features, and their places."""
    places = np.minimum(np.searchsorted(features, found), len(features) - 1)
    known = features[places] == found
    return known, places[known]


def _known_features(features: np.ndarray, terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(column(batch, "text"), lower=True):
                rows, found = _features(words, terms)
                known, places = _places(features, found)
                splits = np.searchsorted(rows[known], np.arange(words.last - words.first + 1)).astype(np.int32)
                part = batch.slice(words.first, words.last - words.first)
                yield pa.RecordBatch.from_arrays(
                    [column(part, "toxic"), pa.ListArray.from_arrays(splits, pa.array(places.astype(np.int32)))], ["toxic", "places"])

    return run


def _fit(lists: list[np.ndarray], toxic: np.ndarray, size: int, swaps: dict[int, int],
         ridge: float = 1e-5, fairness: float = 1.0, steps: int = 500) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam on all rows; each swap of an identity term
    in a row adds the squared change of its score to the loss."""
    places, rows = np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    swapped = [(p, swaps[p]) for x in lists for p in x.tolist() if p in swaps]
    before, after = np.array(swapped, int).reshape(-1, 2).T
    weights, bias = np.zeros(size), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        scores = np.bincount(rows, weights=weights[places], minlength=len(lists)) + bias
        error = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - toxic
        slope = np.bincount(places, weights=error[rows], minlength=size) / len(lists) + ridge * weights
        if len(before):
            change = weights[before] - weights[after]
            slope += 2 * fairness * (np.bincount(before, change, size) - np.bincount(after, change, size)) / len(before)
        slope = np.append(slope, error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def learn_toxicity(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS,
                   identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the classifier on ``text`` and ``toxic`` (0 or 1) of up to
    ``sample_rows`` rows. Rows with another label don't count. With no rows of
    one class, every score is the smoothed share of the other."""
    named = {term: hash_word(term) for group in identity_terms for term in group}
    terms = np.sort(np.array(list(named.values()), np.uint64))
    rows = labelled.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    counts = (rows.mapInArrow(_document_counts(terms), "feature bigint, bad bigint, good bigint")
              .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad + good > 2"))
    share = rows.agg(F.sum("toxic"), F.count("*")).first()
    bad, good = (share[0] or 0) + 1, share[1] - (share[0] or 0) + 1
    odds = F.ln((F.col("bad") + 0.5) / bad) - F.ln((F.col("good") + 0.5) / good)
    telling = F.abs(odds) / F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    best = counts.orderBy(telling.desc(), "feature").limit(FEATURES).select("feature").toPandas()["feature"]
    features = np.union1d(best.to_numpy(np.int64).view(np.uint64), terms)
    matrix = rows.mapInArrow(_known_features(features, terms), "toxic int, places array<int>").toPandas()
    place = {term: int(np.searchsorted(features, value)) for term, value in named.items()}
    swaps = {place[a]: place[b] for group in identity_terms for a, b in zip(group, (*group[1:], group[0]))}
    if matrix.empty:
        return ToxicityModel(features, np.zeros(len(features)), -3.0, terms)
    weights, bias = _fit([np.asarray(x, int) for x in matrix["places"]], matrix["toxic"].to_numpy(), len(features), swaps)
    return ToxicityModel(features, weights, bias, terms)


def _batch_scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    scores = np.zeros(len(texts))
    for words in word_slices(texts, lower=True):
        rows, found = _features(words, model.terms)
        known, places = _places(model.features, found)
        scores[words.first:words.last] = np.bincount(
            rows[known], weights=model.weights[places], minlength=words.last - words.first)
    return 1 / (1 + np.exp(-np.clip(scores + model.bias, -30, 30)))


def sample_labelled(docs: DataFrame, labels: DataFrame, may_learn: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Text and label of up to ``rows`` labelled documents, spread by a hash of their id."""
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").where(may_learn).select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``toxicity`` (0 to 1) of every row, from the whole text.
    Null and empty texts get the score of a text without known words; repeated
    rows get the same score each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), pa.array(_batch_scores(model, column(batch, "text")))], ["doc_id", "toxicity"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, toxicity double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(model, column(batch, "text")) < threshold))

    return docs.mapInArrow(run, docs.schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled
    ones, so that the last third measures how well it works."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_toxicity(sample_labelled(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
