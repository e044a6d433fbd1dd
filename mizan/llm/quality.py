"""Text quality by co-training two classifiers.

One classifier sees the text (its words' shapes and endings, marks, digits,
repetition), the other only what is known about the page (source, language,
length). They start from few labelled documents. In each round, each gives
pseudo-labels to the unlabelled documents that it is surest of, and the other
learns from them too. At the end, labelled documents kept aside calibrate both
scores and weigh them against each other, and every document gets the result.

Every document of the corpus can receive a pseudo-label. Features are computed
once and saved; each step of learning then adds up, over all documents, the
sums that a Newton step needs, so only these sums reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.words import column, mix, word_slices
from mizan.session import saved

TEXT_FEATURES = 512
PAGE_FEATURES = 256
CALIBRATION_ROWS = 10_000
ROUNDS = 4
SHARE_A_ROUND = 0.1
RIDGE = 1e-3
# Edges of the bins in which the documents' log odds are counted.
BINS = np.linspace(-20, 20, 801)
VIEWS = (slice(0, TEXT_FEATURES), slice(TEXT_FEATURES, TEXT_FEATURES + PAGE_FEATURES))
ROWS_AT_ONCE = 2048


@dataclass
class QualityModel:
    text: np.ndarray
    page: np.ndarray
    weights: np.ndarray


def _text_view(texts: pa.Array) -> np.ndarray:
    """Root shares of hashed word beginnings and endings, then overall measures."""
    out = np.zeros((len(texts), TEXT_FEATURES), np.float32)
    kinds = np.zeros((5, 256))
    for k, group in enumerate((b"0123456789", b".,;:!?", b"#$%&*|<>{}[]=_~^\\/@+", b"\n", bytes(range(65, 91)))):
        kinds[k, list(group)] = 1
    for words in word_slices(texts):
        size, rows = words.last - words.first, words.rows
        measures = 10
        part = np.zeros(size * (TEXT_FEATURES - measures))
        for at in (words.part_hashes(np.maximum(words.starts, words.ends - 3), words.ends),
                   mix(words.part_hashes(words.starts, np.minimum(words.ends, words.starts + 3)))):
            cell = rows * (TEXT_FEATURES - measures) + (at % np.uint64(TEXT_FEATURES - measures)).astype(np.int64)
            part += np.bincount(cell, minlength=len(part))
        counts = np.diff(words.splits)
        share = np.sqrt(part.reshape(size, -1) / np.maximum(1, 2 * counts)[:, None])
        bounds = np.concatenate((words.starts, [len(words.data)]))[words.splits]
        chars = np.maximum(1, np.diff(bounds))
        sums = [np.diff(np.concatenate(([0], np.cumsum(kind[words.data])))[bounds]) / chars for kind in kinds]
        distinct = np.bincount(np.unique(np.stack((rows, words.hashes.view(np.int64))), axis=1)[0], minlength=size) if len(rows) else np.zeros(size)
        extra = [*(np.sqrt(x) for x in sums), distinct / np.maximum(1, counts), np.log1p(counts) / 10, counts == 0,
                 np.minimum(1, chars / np.maximum(1, counts) / 20), counts < 20]
        out[words.first:words.last] = np.hstack((share, np.stack(extra, axis=1)))
    return out


def _page_view(batch: pa.RecordBatch) -> np.ndarray:
    """Source, language and length band, hashed."""
    out = np.zeros((batch.num_rows, PAGE_FEATURES), np.float32)
    for name in ("source_code", "lang_code", "length_code"):
        out[np.arange(batch.num_rows), column(batch, name).to_numpy() % PAGE_FEATURES] = 1
    return out


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for whole in batches:
        for begin in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(begin, ROWS_AT_ONCE)
            yield batch, _text_view(column(batch, "text")), _page_view(batch)


def _save_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, text, page in _views(batches):
        rows = [r.tobytes() for r in np.hstack((text, page)).astype(np.float16)]
        yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(rows, pa.binary())], ["doc_id", "features"])


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 80) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the last weight is the bias."""
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    rate = 4 / max(1e-6, float((x**2).sum(1).mean()))
    weights = ahead = np.zeros(x.shape[1], np.float32)
    wanted = y.astype(np.float32)
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - wanted
        after = ahead - np.float32(rate) * (error @ x / len(x) + np.float32(ridge) * ahead)
        ahead, weights = after + step / (step + 3) * (after - weights), after
    return weights


def _logits(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _features(batch: pa.RecordBatch) -> np.ndarray:
    data = b"".join(column(batch, "features").to_pylist())
    return np.frombuffer(data, np.float16).reshape(batch.num_rows, -1).astype(np.float32)


def _both_logits(x: np.ndarray, models: list[np.ndarray]) -> np.ndarray:
    return np.stack([_logits(x[:, view], model) for view, model in zip(VIEWS, models)])


def _summed(table: DataFrame, sums: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """``sums`` of each task's rows, added up on the executors in two steps."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([sums(batches).tobytes()], pa.binary())], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in column(batch, "sums"):
                part = np.frombuffer(value.as_py(), np.float64)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    # With the root of the usual number of tasks, neither step has many blocks to add in one task.
    tasks = math.isqrt(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parts = table.mapInArrow(first, "sums binary").repartition(tasks).mapInArrow(add, "sums binary")
    row = parts.repartition(1).mapInArrow(add, "sums binary").first()
    return np.frombuffer(row["sums"], np.float64) if row else np.zeros(0)


def _newton_step(table: DataFrame, models: list[np.ndarray], cuts: np.ndarray | None = None) -> list[np.ndarray]:
    """Both views' weights after one step of logistic regression.

    ``cuts`` are each view's log odds up to which, and from which, it labels a
    document for the other view; without them only given labels count."""
    sizes = [len(m) for m in models]
    # The curves are symmetric, so only their upper halves are sent.
    halves = [np.triu_indices(n) for n in sizes]

    def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        curves, slopes = [np.zeros((n, n)) for n in sizes], [np.zeros(n + 1) for n in sizes]
        for batch in batches:
            x, given = _features(batch), column(batch, "quality").to_numpy()
            logits = _both_logits(x, models)
            for pupil, teacher in ((0, 1), (1, 0)):
                label = given.copy()
                if cuts is not None:
                    label[(given < 0) & (logits[teacher] <= cuts[teacher, 0])] = 0
                    label[(given < 0) & (logits[teacher] >= cuts[teacher, 1])] = 1
                rows = label >= 0
                known = np.hstack((x[rows, VIEWS[pupil]], np.ones((rows.sum(), 1), np.float32)))
                chance = 1 / (1 + np.exp(-np.clip(logits[pupil][rows], -30, 30)))
                curves[pupil] += (known * (chance * (1 - chance))[:, None]).T @ known
                slopes[pupil] += np.append((chance - label[rows]) @ known, rows.sum())
        return np.concatenate([*(curve[half] for curve, half in zip(curves, halves)), *slopes])

    total = np.split(_summed(table, sums), np.cumsum([len(halves[0][0]), len(halves[1][0]), sizes[0] + 1]))
    stepped = []
    for model, half, sent, slope in zip(models, halves, total[:2], total[2:]):
        curve = np.zeros((len(model), len(model)))
        curve[half] = curve.T[half] = sent
        ridge = RIDGE * max(1.0, slope[-1])
        stepped.append(model - np.linalg.solve(curve + ridge * np.eye(len(model)), slope[:-1] + ridge * model))
    return stepped


def _sure_cuts(table: DataFrame, models: list[np.ndarray], share: float, good: float) -> np.ndarray:
    """For each view, the log odds that bound the surest ``share`` of all
    unlabelled documents, split into bad and good ones as the labels are. A
    view must be sure by odds of about seven to one."""

    def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((2, len(BINS) - 1))
        for batch in batches:
            for view, logits in enumerate(_both_logits(_features(batch), models)):
                counts[view] += np.histogram(np.clip(logits, BINS[0], BINS[-1]), BINS)[0]
        return counts.ravel()

    counts = _summed(table.where("quality < 0"), sums).reshape(2, -1)
    below = np.cumsum(counts, axis=1) / np.maximum(1, counts.sum(axis=1, keepdims=True))
    low = [BINS[np.searchsorted(row, share * (1 - good), "right")] for row in below]
    high = [BINS[min(np.searchsorted(row, 1 - share * good) + 1, len(BINS) - 1)] for row in below]
    return np.stack((np.minimum(low, -2), np.maximum(high, 2)), axis=1)


def co_train(table: DataFrame, rounds: int = ROUNDS) -> QualityModel:
    """Fit both views on saved features; ``quality`` is 0, 1, or -1 where
    unknown, and rows marked ``aside`` only calibrate."""
    models = [np.zeros(TEXT_FEATURES + 1), np.zeros(PAGE_FEATURES + 1)]
    known = table.where("quality >= 0")
    good = known.agg(F.avg("quality")).first()[0]
    if good is None:
        return QualityModel(*models, np.zeros(3))
    taught = table.where("not aside")
    for _ in range(4):
        models = _newton_step(taught.where("quality >= 0"), models)
    for turn in range(1, rounds + 1):
        models = _newton_step(taught, models, _sure_cuts(taught, models, SHARE_A_ROUND * turn, good))
    aside = known.where("aside").orderBy(F.xxhash64("features")).limit(CALIBRATION_ROWS).toArrow().combine_chunks()
    if not aside.num_rows:
        return QualityModel(*models, np.array([0.5, 0.5, 0]))
    batch = aside.to_batches()[0]
    both = _both_logits(_features(batch), models).T.astype(np.float32)
    return QualityModel(*models, _fit(both, column(batch, "quality").to_numpy(), ridge=1e-3, steps=500))


def _prepared(docs: DataFrame, *more: str) -> DataFrame:
    band = F.coalesce(F.log2(F.length("text") + 1).cast("int"), F.lit(-1))
    codes = {"source_code": F.xxhash64(F.lit("source"), "source"), "lang_code": F.xxhash64(F.lit("lang"), "lang"),
             "length_code": F.xxhash64(F.lit("length"), band)}
    return docs.select(*more, "text", *(F.pmod(code, F.lit(1 << 30)).alias(name) for name, code in codes.items()))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Co-train on all ``docs``, with the ``quality`` of 0 or 1 that ``labels``
    gives some of them. A quarter of the labelled ones only calibrate, at most
    ``CALIBRATION_ROWS`` of them."""
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    # Large labels make this join a shuffle, in which features take far less room than whole texts.
    features = _prepared(docs, "doc_id").mapInArrow(_save_views, docs.select("doc_id").schema.add("features", "binary"))
    return co_train(saved(features.join(known, "doc_id", "left").select(
        F.coalesce("quality", F.lit(-1)).alias("quality"),
        F.coalesce(aside & F.col("quality").isNotNull(), F.lit(False)).alias("aside"), "features")))


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text, page in _views(batches):
            both = _logits(text, model.text), _logits(page, model.page)
            total = model.weights[0] * both[0] + model.weights[1] * both[1] + model.weights[2]
            chances = [1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (total, *both)]
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), *(pa.array(x.astype(np.float64)) for x in chances)],
                                             ["doc_id", "quality", "text_quality", "page_quality"])

    return run


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1, higher is better) and each view's own
    score for every row. Null texts score as empty ones, a null source or
    language is a value of its own, repeated rows score the same, and a model
    without labels gives 0.5."""
    return _prepared(docs, "doc_id").mapInArrow(
        _score(model), "doc_id bigint, quality double, text_quality double, page_quality double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, to rank or filter training text. One third
    of the labels takes no part in learning and measures the result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_quality(docs, learn_quality(docs.where(~held_out), labels.where(~held_out))).withColumn("held_out", held_out)
