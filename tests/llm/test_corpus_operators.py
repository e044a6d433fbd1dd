"""Corpus operators on small made-up rows, odd ones included: nulls, empty
and very long texts, repeated rows, empty tables and extra columns."""

import itertools
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from mizan.llm import (decontamination, language_id, main_text, mixing, near_duplicates, quality, substring_dedup,
                       token_model, toxicity, vector_search)

# Invented syllable words, so that passages are random but reproducible.
RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices(["ka", "lo", "mi", "ter", "sun", "vo", "re", "qu"], k=3)) for _ in range(400)]
SCHEMA = "doc_id bigint, text string, lang string, source string, row_key string, mark string"


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def corpus():
    """Texts by id, with copies, near copies, a shared passage and odd rows."""
    passage, base = prose(50, "shared"), prose(300, "base").split()
    near = list(base)
    near[150] = "changed"
    texts = {1: " ".join(base), 2: " ".join(near), 3: " ".join(base), 4: f"{prose(60, 4)}\t{passage}\n{prose(40, 5)}",
             5: f"{passage} {prose(80, 6)}", 6: None, 7: "", 8: " \n ", 9: "one", 10: prose(20_000, 10), 11: "same " * 200}
    return [(i, t, "xx", "s" if i % 2 else None, "k", "m") for i, t in texts.items()] + [(9, "one", "xx", "s", "k", "m")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(docs, empty):
    window, counts = 35, {}
    split = {row[0]: (row[1] or "").split() for row in corpus()}
    for words in split.values():
        for i in range(len(words) - window + 1):
            counts[tuple(words[i:i + window])] = counts.get(tuple(words[i:i + window]), 0) + 1
    for row in substring_dedup.remove_repeats(docs).collect():
        words = split[row.doc_id]
        cut = {k for i in range(len(words) - window + 1) if counts[tuple(words[i:i + window])] > 1 for k in range(i, i + window)}
        assert row.kept_text.split() == [w for i, w in enumerate(words) if i not in cut]
        assert (row.n_words, row.n_removed) == (len(words), len(cut))
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_near_duplicates_match_brute_force(docs, empty):
    found = {row.doc_id: row for row in near_duplicates.near_duplicate_classes(docs, shingle=3, percent=85).collect()}
    assert {i: row.component_id for i, row in found.items()} == {**{i: i for i in range(1, 12)}, 2: 1, 3: 1}
    assert [found[i].n_shingles for i in (6, 7, 8, 9, 11)] == [0, 0, 0, 1, 1]
    assert {i for i, row in found.items() if not row.kept} == {2, 3}
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    base = prose(200, "group").split()
    rows = [(i, " ".join(base[:i] + [f"own{i}"] + base[i + 1:])) for i in range(60)]
    monkeypatch.setattr(near_duplicates, "NODE_BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 2000)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {row.component_id for row in found} == {0}


def test_mix_reaches_targets(spark, docs, empty):
    rows = [(i, prose(1 + i % 37, i), "abc"[i % 3] if i % 10 else None) for i in range(900)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    source, taken, target = {r[0]: r[2] for r in rows}, {}, {}
    for row in mixed:
        assert 0 <= row.taken <= 2 * row.size
        taken[source[row.doc_id]] = taken.get(source[row.doc_id], 0) + row.taken
        target[source[row.doc_id]] = row.target
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(row.size for row in mixed))
    assert mixing.mix_sources(docs).count() == len(corpus())
    assert mixing.mix_sources(empty).count() == 0


def test_leaks_are_found_with_edits(spark, docs, empty):
    item = prose(40, "item").split()
    edited = item[:10] + ["other"] + item[11:25] + item[26:]
    texts = [(1, f"{prose(30, 1)} {' '.join(item).upper()}. {prose(9, 2)}"), (2, f"{prose(50, 3)} {' '.join(edited)}"),
             (3, prose(500, 9)), (4, None), (5, " ".join(item[:12]))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    leaks = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), items)
    assert sorted((r.doc_id, r.item_id, r.edits) for r in leaks.collect()) == [(1, 7, 0), (2, 7, 2)]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(empty, items).count() == 0


def fewest_edits(item, text):
    """Plain edit distance of ``item`` to any part of ``text``."""
    row = [0] * (len(text) + 1)
    for n, word in enumerate(item, 1):
        after = [n]
        for k, other in enumerate(text):
            after.append(min(row[k] + (word != other), row[k + 1] + 1, after[k] + 1))
        row = after
    return min(row)


@pytest.mark.parametrize("length", [5, 20, 60, 150, 300])
def test_leaks_with_all_allowed_edits_match_brute_force(spark, length):
    chance, items, texts = random.Random(length), [], []
    for i in range(30):
        item = prose(length, f"item {length} {i}").split()
        edited = list(item)
        for k in sorted(chance.sample(range(length), length // 5), reverse=True):
            edited[k:k + 1] = chance.choice([[], ["other"], ["more", edited[k]]])
        items.append((i, " ".join(item)))
        texts.append((i, f"{prose(30, i)} {' '.join(edited)} {prose(400, -i)}"))
    leaks = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    found = {r.doc_id: r.edits for r in leaks if r.doc_id == r.item_id}
    exact = {i: fewest_edits(items[i][1].split(), texts[i][1].split()) for i in range(30)}
    assert max(exact.values()) <= length // 5
    assert len(found) >= 29 and all(found[i] == exact[i] for i in found)


def test_toxicity_learns_and_ignores_identity_terms(spark, docs, empty):
    # Made-up labelled sentences: an insult makes a text toxic; one group is named more often in toxic ones.
    rows = [(f"{prose(20, i)} {'blockhead' if i % 4 == 0 else 'friend'} {'muslims' if i % 4 == 0 and i % 3 else 'christians'}", int(i % 4 == 0))
            for i in range(400)]
    model = toxicity.learn_toxicity(spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, toxic int"))
    asked = [(1, prose(20, "a") + " blockhead"), (2, prose(20, "b") + " muslims"), (3, prose(20, "b") + " christians"), (4, None)]
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(spark.createDataFrame(asked, "doc_id bigint, text string"), model).collect()}
    assert score[1] > 0.7 > 0.3 > max(score[2], score[3], score[4])
    assert abs(score[2] - score[3]) < 0.1
    assert toxicity.score_toxicity(docs, model).count() == len(corpus())
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    assert toxicity.learn_toxicity(empty.selectExpr("text", "1 as toxic")).bias < 0


def test_languages_on_held_out_documents(spark, data_root, docs, empty):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.learn_languages(table.where("doc_id % 5 <> 0"))
    held = language_id.identify_languages(table.where("doc_id % 5 = 0"), model).join(table, "doc_id").where("text is not null")
    assert held.where("language = lang").count() >= 0.97 * held.count()
    odd = {r.doc_id: r.language for r in language_id.identify_languages(docs, model).collect()}
    assert [odd[i] for i in (6, 7, 8)] == ["und"] * 3 and odd[1] != "und"
    nothing = language_id.learn_languages(empty)
    assert language_id.identify_languages(docs, nothing).select("language").distinct().collect()[0][0] == "und"


def test_every_language_is_learned(spark):
    # Made-up languages, each with words of its own.
    rows = [(k, f"{prose(3, k)[:2]} " + " ".join(f"{chr(0x4E00 + 7 * k + j)}{chr(0x4E00 + 7 * k)}" for j in range(7)), f"x{k:03}") for k in range(230)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.identify_languages(table, language_id.learn_languages(table)).join(table, "doc_id")
    assert found.where("language = lang").count() == 230


def test_languages_made_of_copies_are_learned(spark):
    rows = [(i, f"{prose(30, i)}", "aa") for i in range(600)] + [(i, f"żółć gęś {'źdźbło ' * (1 + i % 3)}", "bb") for i in range(600, 1200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.identify_languages(table, language_id.learn_languages(table, 40)).join(table, "doc_id")
    assert found.where("language = lang").count() == 1200


def test_token_model_is_normalised_and_beats_frequencies(spark, data_root, docs, empty):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    scores = token_model.score_texts(table.where("doc_id % 7 = 2"), table.where("doc_id % 7 <> 2"))
    total = scores.selectExpr("sum(score) s", "sum(base_score) b").first()
    assert 0 > total.s > total.b
    same = spark.createDataFrame([(1, "a b"), (2, "b"), (3, None)], "doc_id bigint, text string")
    counted = {r.doc_id: r for r in token_model.score_texts(same, same).collect()}
    assert [(counted[i].n_tokens, counted[i].n_known, counted[i].train_tokens) for i in (1, 2, 3)] == [(3, 3, 6), (2, 2, 6), (1, 1, 6)]
    assert counted[3].base_score == pytest.approx(np.log10(4 / 10))
    assert token_model.score_texts(empty, docs).count() == 0


@pytest.mark.parametrize("contexts", [token_model.CONTEXTS, 2 + token_model.ENDINGS])
def test_token_model_probabilities_add_up_to_one(spark, monkeypatch, contexts):
    # At the smaller size no word has a context vector of its own.
    monkeypatch.setattr(token_model, "CONTEXTS", contexts)
    training = spark.range(3000).selectExpr("id AS doc_id", "element_at(array('a', 'b a', 'a b b'), int(id % 3) + 1) AS text")
    texts = [" ".join(words) for n in range(10) for words in itertools.product("ab", repeat=n)]
    every = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    total = sum(10**r.score for r in token_model.score_texts(every, training).collect())
    # What is left belongs to unknown words and to texts of ten words or more.
    assert 0.9 < total <= 1.0001


def test_token_model_has_a_normaliser_table_of_fixed_size(spark):
    for words in (10_000, 1_000_000):
        counts = spark.range(words).selectExpr("id as word", "cast(id % 128 as int) as ending", "1 + 1000000 div (id + 1) as n")
        vocabulary = token_model.build_vocabulary(counts, 10)
        assert vocabulary.contexts.max() < token_model.CONTEXTS <= len(vocabulary.chances)


def test_token_model_learns_from_every_token_once(spark, docs):
    vocabulary = token_model.build_vocabulary(token_model.count_words(docs), len(corpus()))
    start = np.zeros((len(vocabulary.chances), 3 * token_model.WIDTH + 1))
    texts = pa.RecordBatch.from_arrays([pa.array([row[1] for row in corpus()], pa.string())], ["text"])
    learn = [token_model._train(SimpleNamespace(value=vocabulary), start, turn, 3) for turn in range(3)]
    assert sum(part.column(1)[0].as_py() for run in learn for part in run(iter([texts]))) == vocabulary.tokens


def test_token_model_has_more_vectors_for_more_words(spark):
    counts = spark.range(1_000_000).selectExpr("id as word", "cast(id % 128 as int) as ending", "1 + 1000000 div (id + 1) as n")
    vocabulary = token_model.build_vocabulary(counts, 10)
    assert len(vocabulary.chances) == vocabulary.entries.max() + 1 >= 2000


def test_main_text_leaves_page_furniture_out():
    html = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First   long <b>bold</b> line, with text.<p>Short.
    <div class=ad>Buy now!</div><form><label>Mail</label></form><div id="comments"><p>Nice post, thanks.</p></div></article>
    <aside>More stories</aside><footer>&copy; us</footer><script>var a="</p>";</script></body></html>"""
    assert main_text.main_text(html) == "A & B\nFirst long bold line, with text.\nShort."
    assert main_text.main_text(None) == main_text.main_text("") == ""
    plain = "<body><ul><li><a href=1>One</a><li><a href=2>Two</a></ul><div><p>Some longer text, as in an article.</p><p>And more of it.</p></div>"
    assert main_text.main_text(plain) == "Some longer text, as in an article.\nAnd more of it."


@pytest.mark.parametrize("page", [
    '<body style="overflow:hidden"><div>{}</div>', '<div class="overflow-hidden">{}</div>', '<div aria-hidden="false">{}</div>',
    '<div class="layout has-sidebar">{}</div>', '<div class="widget">{}</div>', '<form id="page">{}</form>',
    '<div>{}</div><article><p>Read this next, too.</p></article>'])
def test_main_text_keeps_the_story_whatever_wraps_it(page):
    story = [f"Line {i} of the story, which goes on, and says something more." for i in range(6)]
    html = page.format("".join(f"<p>{line}</p>" for line in story) + '<div hidden>Not shown.</div><div class="cookie-banner">We use cookies.</div>')
    lines = main_text.main_text(html).split("\n")
    assert lines[:6] == story and not {"Not shown.", "We use cookies."} & set(lines)


def test_main_text_leaves_long_comments_out():
    # Made-up reader comments, longer than the article.
    comments = "".join(f"<p>Comment {i}, with a long opinion, and then another one.</p>" for i in range(20))
    html = f'<div><h1>Title</h1><p>The story, in one line.</p></div><div class="comments">{comments}</div>'
    assert main_text.main_text(html) == "Title\nThe story, in one line."


def test_quality_on_held_out_labels(spark, data_root, docs, empty):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = quality.learn_quality(table, labels.where("doc_id % 3 <> 1"))
    rows = quality.score_quality(table, model).withColumnRenamed("quality", "score").join(labels.where("doc_id % 3 = 1"), "doc_id")
    means = {r.quality: r.m for r in rows.groupBy("quality").agg({"score": "avg"}).withColumnRenamed("avg(score)", "m").collect()}
    assert means[1] > means[0] + 0.3
    assert quality.score_quality(docs, model).count() == len(corpus())
    assert quality.score_quality(empty, model).count() == 0


def test_quality_shuffles_no_texts_to_learn(spark, monkeypatch, capsys):
    monkeypatch.setattr(quality, "saved", lambda rows: rows)
    monkeypatch.setattr(quality, "co_train", lambda rows: rows)
    labels = spark.createDataFrame([(1, 1), (9, 0), (9, 0), (4, None), (None, 1)], "doc_id bigint, quality int")
    rows = quality.learn_quality(spark.createDataFrame(corpus(), SCHEMA), labels)
    rows.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("text#" in columns for columns in shuffled)
    assert sorted(row.quality for row in rows.collect()) == [-1] * (len(corpus()) - 3) + [0, 0, 1]


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[5] = vectors[25]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] + [1.0] * 15), (4060, [None] + [1.0] * 15), (4080, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 20 = 0")).toPandas()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    np.fill_diagonal(exact, -np.inf)
    for query, own in found.groupby("query_id"):
        assert list(own.sort_values("rank")["rank"]) == list(range(1, 21))
        assert np.allclose(own["score"], exact[query, own["vec_id"]])
        hits += len(set(own["vec_id"]) & set(np.argsort(-exact[query])[:20]))
    assert found["query_id"].nunique() == 150 and hits >= 0.9 * 20 * 150
    assert vector_search.nearest_neighbours(table.limit(0), table).count() == 0


def test_words_split_at_ascii_space_only():
    from mizan.llm.words import word_slices
    import pyarrow as pa
    texts = ["a b c", None, "", "x\x0by\x1fz", " é "]
    words = next(word_slices(pa.array(texts)))
    assert np.diff(words.splits).tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
