"""Language identification in two steps: family first, then the language.

Texts become hashed three-byte counts. Linear support vector machines pick the
language family; within it, one machine for each pair of languages votes, so
close languages are told apart by what differs between just these two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.words import column, text_slices

# Families by language code; a language not named here is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "turkic": ("tr", "az", "kk", "uz"),
    "semitic": ("ar", "he", "mt"),
    "indic": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
}
BUCKETS = 4096
SAMPLE_TEXTS = 4000
LEAST_TEXTS = 50
ROWS_AT_ONCE = 512
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.int64)
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32
_FOLD[65:91] += 32


@dataclass
class LanguageModel:
    """Linear separators, one column each: one per family (if there are
    several), then one per pair of languages within a family."""

    families: list[str]
    languages: list[str]
    family_of: np.ndarray
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    columns: dict = field(default_factory=dict)


def _vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Length-one vectors of the root counts of three-byte groups, by row.
    Marks, digits and white space count as one blank."""
    codes = np.concatenate((_FOLD[data], [32, 32]))
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    last = np.zeros(len(data) + 2, bool)
    last[np.concatenate((offsets[1:] - 1, offsets[1:] - 2)).clip(0)] = True
    last = last[:len(data)]
    groups = ((codes[:-2] * 66_049 + codes[1:-1] * 257 + codes[2:]) * 2_654_435_761 >> 15) % BUCKETS
    use = ~last & ((codes[:-2] != 32) | (codes[1:-1] != 32))
    # The last two bytes of a text stand for their group with blanks behind.
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    groups[ends] = (codes[ends] * 66_049 * 2_654_435_761 >> 15) % BUCKETS
    use[ends] = codes[ends] != 32
    counts = np.bincount(rows[use] * BUCKETS + groups[use], minlength=(len(offsets) - 1) * BUCKETS)
    vectors = np.sqrt(counts.reshape(-1, BUCKETS)).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _row_vectors(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    for first, last, data, offsets in text_slices(texts):
        for begin in range(0, last - first, ROWS_AT_ONCE):
            own = offsets[begin:begin + ROWS_AT_ONCE + 1]
            yield first + begin, first + begin + len(own) - 1, _vectors(data[own[0]:own[-1]], own - own[0])


def _training_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, vectors in _row_vectors(column(batch, "text")):
            yield pa.RecordBatch.from_arrays(
                [column(batch, "lang").slice(first, last - first),
                 pa.array([v.astype(np.float16).tobytes() for v in vectors], pa.binary())], ["lang", "vector"])


def _separate(vectors: np.ndarray, positive: np.ndarray, ridge: float = 1e-4, steps: int = 120) -> np.ndarray:
    """Weights and bias of linear support vector machines (squared hinge
    loss, both classes weighing the same), by accelerated gradient steps.
    ``positive`` has a column for each machine, as has the result."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / np.maximum(1, positive.sum(0)), 0.5 / np.maximum(1, (~positive).sum(0))).astype(np.float32)
    vectors = np.hstack((vectors, np.full((len(vectors), 1), 0.3, np.float32)))
    weights = ahead = np.zeros((vectors.shape[1], positive.shape[1]), np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (vectors @ ahead))
        after = ahead - 0.45 * (ridge * ahead - 2 * vectors.T @ (share * sign * short))
        ahead, weights = after + step / (step + 3) * (after - weights), after
    return weights


def learn_languages(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit the machines on ``text`` and ``lang``, for every language there is.

    Each language gives about the same number of distinct texts, ``sample_texts``
    in all but at least ``LEAST_TEXTS`` each, or all of its texts if it has
    fewer; copies count once. Rows without text or language don't count."""
    known = docs.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    sizes = {r["lang"]: r["texts"] for r in known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [], np.zeros(0, int), [], np.zeros((BUCKETS + 1, 0), np.float32))
    each = max(LEAST_TEXTS, sample_texts / len(languages))
    # The count of texts is estimated, so a language near the limit gives all of them.
    shares = [(k, 1.0 if n <= 1.2 * each else each / n) for k, n in sizes.items()]
    shares = docs.sparkSession.createDataFrame(shares, "lang string, share double")
    sample = known.join(F.broadcast(shares), "lang").where(F.shiftrightunsigned("hash", 11) * 2.0**-53 < F.col("share"))
    sample = sample.dropDuplicates(["lang", "hash"]).select("text", "lang")
    rows = sample.mapInArrow(_training_vectors, "lang string, vector binary").toPandas()
    vectors = np.frombuffer(b"".join(rows["vector"]), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    spoken = rows["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy()
    names = [next((f for f, codes in FAMILIES.items() if k.lower().split("-")[0] in codes), k) for k in languages]
    families = sorted(set(names))
    family_of = np.array([families.index(f) for f in names])
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family_of[a] == family_of[b]]
    machines = [np.zeros((BUCKETS + 1, 0), np.float32)]
    if len(families) > 1:
        machines.append(_separate(vectors, family_of[spoken][:, None] == np.arange(len(families))))
    for a, b in pairs:
        own = (spoken == a) | (spoken == b)
        machines.append(_separate(vectors[own], (spoken[own] == a)[:, None]))
    weights = np.concatenate(machines, axis=1)
    return LanguageModel(families, languages, family_of, pairs, weights)


def _decide(model: LanguageModel, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and confidence of each row."""
    margins = vectors @ model.weights[:-1] + 0.3 * model.weights[-1]
    several = len(model.families) if len(model.families) > 1 else 0
    family = margins[:, :several].argmax(axis=1) if several else np.zeros(len(vectors), int)
    sure = 1 / (1 + np.exp(-4 * margins[np.arange(len(vectors)), family])) if several else np.ones(len(vectors))
    votes, trust = np.zeros((2, len(vectors), len(model.languages)))
    for k, (a, b) in enumerate(model.pairs, several):
        chance = 1 / (1 + np.exp(-4 * margins[:, k]))
        votes[:, a] += (chance >= 0.5) + 0.1 * chance
        votes[:, b] += (chance < 0.5) + 0.1 * (1 - chance)
        trust[:, a] += chance
        trust[:, b] += 1 - chance
    votes[model.family_of[None, :] != family[:, None]] = -1
    language = votes.argmax(axis=1)
    rivals = np.bincount(model.family_of)[family] - 1
    return language, sure * np.where(rivals > 0, trust[np.arange(len(vectors)), language] / np.maximum(rivals, 1), 1)


def _predictions(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            language, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            if model.languages:
                for first, last, vectors in _row_vectors(column(batch, "text")):
                    language[first:last], score[first:last] = _decide(model, vectors)
            silent = ~column(batch, "has_letter").to_numpy(zero_copy_only=False).astype(bool)
            language[silent], score[silent] = len(model.languages), 0
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), pa.array(names[language], pa.string()), pa.array(score)], ["doc_id", "language", "confidence"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``language`` and ``confidence`` (0 to 1) of every row, from
    the whole text. Null texts and texts without a letter are ``und`` with
    confidence 0, as is everything if the model knows no language; repeated
    rows get the same answer each."""
    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", spoken.alias("has_letter")).mapInArrow(
        _predictions(model), "doc_id bigint, language string, confidence double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a
    known language, so that the rest measures how well it works."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"))
