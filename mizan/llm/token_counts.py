"""Token counts of whole texts under a published tokenizer.

Most words of a text are a single token, and most others come up again and
again. So the vocabulary is tried out once on the driver: which of its entries
encode alone as one token? Pieces of text that match those count as one
without being encoded; only the rest go through the tokenizer's merges. Every
task also remembers the words it has counted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mizan.llm.words import column

# Bytes of words that a task remembers, each with about 100 bytes of overhead.
REMEMBERED_BYTES = 64 << 20


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pieces(tokenizer: Tokenizer, text: str) -> list[str]:
    """The parts of a text that the tokenizer encodes one by one."""
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether words can be encoded one by one: white space is dropped, and no
    added token holds any."""
    if tokenizer.pre_tokenizer is None or any(re.search(r"\s", t.content) for t in tokenizer.get_added_tokens_decoder().values()):
        return False
    return _pieces(tokenizer, " one \n\t two ") == _pieces(tokenizer, "one") + _pieces(tokenizer, "two")


def single_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The pieces that the merges turn into exactly one token, found by
    encoding every vocabulary entry that can end a piece."""
    end = tokenizer.model.end_of_word_suffix or ""
    entries = (t[:len(t) - len(end)] for t in tokenizer.get_vocab(with_added_tokens=False) if t.endswith(end))
    return frozenset(piece for piece in entries if piece and len(tokenizer.model.tokenize(piece)) == 1)


def word_counter(tokenizer: Tokenizer, single: frozenset[str]) -> Callable[[bytes], int]:
    """A function that counts the tokens of a word. Words that hold an added
    token (such as an end-of-text mark) are left to the tokenizer as a whole."""
    added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    marks = re.compile("|".join(added)) if added else None

    def count(word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        if marks and marks.search(text):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(1 if piece in single else len(tokenizer.model.tokenize(piece)) for piece in _pieces(tokenizer, text))

    return count


def _text_counts(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, single = shared.value
        count, known = word_counter(_tokenizer(definition), single), {}
        held = 0
        for batch in batches:
            sizes, totals = [], []
            for scalar in column(batch, "text").cast(pa.large_binary()):
                text = scalar.as_py() or b""
                words = text.split()
                for word in set(words).difference(known):
                    known[word] = count(word)
                    held += len(word) + 100
                sizes.append(len(text))
                totals.append(sum(map(known.__getitem__, words)))
                if held > REMEMBERED_BYTES:
                    known.clear()
                    held = 0
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole
    text, as the tokenizer file gives them without added begin or end tokens.
    Marks such as ``<|endoftext|>`` inside a text count as one token, the
    library's default.

    A null text counts as an empty one, with no tokens; repeated rows are
    counted each; an empty table gives no rows. The file is read on the
    driver, so executors need no copy. It must be a tokenizer that drops white
    space; others raise ``ValueError``, as their words can't be counted alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = _tokenizer(definition)
    if not _splits_at_spaces(tokenizer):
        raise ValueError(f"{tokenizer_path}: this tokenizer encodes white space")
    shared = docs.sparkSession.sparkContext.broadcast((definition, single_tokens(tokenizer)))
    return docs.select("doc_id", "text").mapInArrow(_text_counts(shared), "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether it outgrows a context of ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), f"{folder}/word_bpe_49k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
