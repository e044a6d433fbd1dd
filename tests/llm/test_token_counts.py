"""Token counts against the tokenizer itself, on made-up and odd texts."""

import os

import pytest
from tokenizers import Tokenizer

from mizan.llm.token_counts import count_tokens, single_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = ["The quick brown fox's 12 jumps, isn't it?", None, "", " \n\t ", "İstanbul J̌ ΣΑΣ été naïve",
         "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "日本語の文章です。　مرحبا بالعالم", "x\x1cy\x85z w \x00", "😀👍🏽 #$%",
         "supercalifragilistic " * 700, "ab" * 5000, "́ combining", "֏՘ \U00010940\U0001fae8"]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder with tokenizer files")
def test_counts_match_the_tokenizer(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, text, 7) for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    expected = sorted((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    assert sorted(map(tuple, count_tokens(docs, path).collect())) == expected
    assert count_tokens(docs.where("false"), path).count() == 0
    assert {"the", "ing"} <= single_tokens(tokenizer)


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder with tokenizer files")
def test_tokenizers_that_keep_spaces_are_refused(spark):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), f"{FOLDER}/byte_bpe_50k.json")
