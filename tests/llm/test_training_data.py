"""Training-data operators on small rows; all texts, secrets and chats are made up for the tests."""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import (byte_pairs, chat_format, language_id, nearest_vectors, packing, resharding, secret_scan,
                        similar_texts, similar_vectors, toxicity)

ENGLISH = "the cat sat on the mat and then it went out of the house to see what the weather was like today".split()
GERMAN = "der hund lief durch den wald und dann ging er nach hause um zu sehen ob das wetter schön war".split()


def _sentences(words, n, seed=0):
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=30)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Two languages, odd texts, and a column whose name an operator also uses."""
    texts = [(t, "en") for t in _sentences(ENGLISH, 60)] + [(t, "de") for t in _sentences(GERMAN, 60)]
    texts += [(None, "en"), ("", None), ("12 34", None), ("the cat " * 20_000, None), texts[0], texts[0]]
    return spark.createDataFrame([(i, t, lang, "clash", len(t or "")) for i, (t, lang) in enumerate(texts)],
                                 "doc_id long, text string, lang string, found string, n_chars long").cache()


def _texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_languages(docs):
    models = language_id.train(docs)
    found = docs.select("doc_id", language_id.identify(F.col("text"), models).alias("found")).select("doc_id", "found.*").collect()
    by_id = {r["doc_id"]: r for r in found}
    assert all(by_id[i]["lang"] == ("en" if i < 60 else "de") and by_id[i]["accepted"] for i in range(120))
    assert [(by_id[i]["lang"], by_id[i]["score"], by_id[i]["accepted"]) for i in (120, 121, 122)] == [("und", 0.0, False)] * 3
    assert by_id[123]["lang"] == "en" and all(0 <= r["score"] <= 1 for r in found)


def test_languages_without_labels(docs):
    models = language_id.train(docs.where("lang = 'none'"))
    assert {r[0] for r in docs.select(language_id.identify(F.col("text"), models)["lang"]).collect()} == {"und"}


def test_character_model_sums_to_one():
    import pandas as pd
    models = language_id.build(pd.DataFrame({"lang": "x", "word": ["aab", "aba", "bb"], "n": [3, 2, 1]}))
    ends = [language_id.END, "a", "b"]
    total = 0.0
    for letter in ends:  # chance of each character after the start of a word
        gram, context, _ = language_id.hashes([letter] if letter != language_id.END else [""])
        chance = language_id.find(models.grams[0], models.shares[0], gram[0][:1], 0)
        for k in range(1, language_id.ORDER):
            chance = (language_id.find(models.grams[k], models.shares[k], gram[k][:1], 0)
                      + language_id.find(models.contexts[k - 1], models.rest[k - 1], context[k - 1][:1], 1) * chance)
        total += float(chance[0, 0])
    assert 0.8 < total <= 1.0001


def test_toxicity_sees_through_spelling(spark):
    draw = random.Random(3)
    rows = []
    for i in range(400):
        words = draw.choices(ENGLISH, k=30)
        if i % 4 == 0:
            words[draw.randrange(30)] = words[draw.randrange(30)] = "blockhead"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic").union(spark.createDataFrame([(1, None)], "a long, b int")))
    odd = spark.createDataFrame([(0, "the bl0ckh3ad sat"), (1, "on the mat"), (2, None), (3, ""), (4, "you bloooockhead went"),
                                 (5, "it was b l o c k h e a d today"), (6, "x1" * 5000)], "i int, text string")
    score = {r["i"]: r["s"] for r in odd.select("i", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert min(score[i] for i in (0, 4, 5)) > 0.5 > max(score[i] for i in (1, 2, 3, 6))
    restored = [r[0] for r in odd.orderBy("i").select(toxicity.restored_text(F.col("text"), model)).collect()]
    assert restored[0] == "the blockhead sat" and restored[2] is None


def test_stems_are_counted_in_parts_of_bounded_size():
    """However many different words the texts of a task hold, only so many counts are kept at a time."""
    texts = [f"common word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)] + [None]
    rows = pa.RecordBatch.from_pydict({"text": texts, "toxic": pa.array([i % 3 == 0 for i in range(601)]).cast(pa.int32())})
    letters = {"  c": 1.0}
    parts = list(toxicity.stem_counts(iter([rows]), letters, most=100))
    whole = list(toxicity.stem_counts(iter([rows]), letters))
    assert len(whole) == 1 and max(part.num_rows for part in parts) < 120

    def summed(batches):
        sums = {}
        for row in pa.Table.from_batches(batches).to_pylist():
            toxic, clean = sums.get(row["stem"], (0, 0))
            sums[row["stem"]] = toxic + row["toxic"], clean + row["clean"]
        return sums

    assert summed(parts) == summed(whole)
    assert summed(whole)[""] == (201, 400) and summed(whole)["common$"] == (200, 400)


def test_texts_that_count_as_toxic_leave_the_corpus(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(i, "x", i / 10) for i in range(10)], "doc_id long, text string, score double")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(toxicity, "toxicity", lambda text, model: F.col("score"))
    assert {r["doc_id"] for r in corpus_pipeline.civil_texts(spark, rows, scratch).collect()} == {0, 1, 2}


def test_byte_pairs_equal_the_tokenizers_library(spark):
    path = byte_pairs.vocabulary_path("byte_bpe_50k.json")
    draw, own = random.Random(1), Tokenizer.from_file(path)
    texts = ["", "<|endoftext|>a<|endoftext|>", "a" * 3000, "don't 　stop\u0085\x1c x", "日本語😀 العربية"]
    texts += ["".join(draw.choices("ab etaoin'0.,\n\té😀中", k=draw.choice([3, 9, 40]))) for _ in range(2000)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([None, *texts])], "i int, text string")
    got = byte_pairs.encode_decode(rows, path, into="c").orderBy("i").collect()
    assert (got[0]["c"]["ids"], got[0]["c"]["decoded"]) == ([], "")
    for text, row in zip(texts, got[1:]):
        assert row["c"]["ids"] == own.encode(text, add_special_tokens=False).ids and row["c"]["decoded"] == text


def test_packing_keeps_every_token(docs):
    path = byte_pairs.vocabulary_path("word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, context=256, window_tokens=5000).toPandas()
    for doc, text in _texts(docs).items():
        mine = pieces[pieces.doc_id == doc].sort_values("start")
        ids = np.frombuffer(b"".join(mine.token_ids), "<u4").tolist()
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert mine.start.tolist() == [0, *np.cumsum(mine.length)[:-1]]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        size = int(sequence.length.sum())
        assert size <= 256 and size & (size - 1) == 0


def test_packing_keeps_large_ids_and_other_tokenizers_rules(spark):
    """Ids that no floating-point number can hold, beside a null one, and a tokenizer that keeps case and white space."""
    path = byte_pairs.vocabulary_path("byte_bpe_50k.json")
    rows = spark.createDataFrame([(9007199254740993, "Hello  World"), (None, "x")], "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: np.frombuffer(r["token_ids"], "<u4").tolist() for r in packing.pack_documents(rows, path).collect()}
    own = Tokenizer.from_file(path)
    assert found == {9007199254740993: [*own.encode("Hello  World").ids, 2], None: [*own.encode("x").ids, 2]}


def test_packing_encodes_plain_text_without_the_whole_tokenizer():
    """The slow tokenizer is only needed for words with other characters, and both give the library's ids."""
    path = byte_pairs.vocabulary_path("word_bpe_49k.json")
    draw, own = random.Random(3), Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        tokenizer = packing.DocumentTokenizer(f.read(), 2)

    def check(texts):
        for text, found in zip(texts, tokenizer.encode(texts)):
            assert np.frombuffer(found, "<u4").tolist() == [*own.encode(text, add_special_tokens=False).ids, 2]

    check(["", " \n", "It's THE cat's, isn't it?\r\n\tWe'll see 2024...", "Schön ÀÉ" * 50, "a" * 3000])
    check(["".join(draw.choices("etaoinshrldu TEé'.,0\n", k=draw.choice([3, 9, 40]))) for _ in range(2000)])
    assert "whole" not in vars(tokenizer)
    check(["a <|endoftext|> b", "x<y e\u0301t\u00e9\u00a0z \0a 中文 the cat", "İstanbul"])
    check(["".join(draw.choices("abc é<中\0\u0301\u2003'.\n", k=draw.choice([3, 9, 40]))) for _ in range(2000)])


def test_packing_hands_on_a_window_in_small_batches():
    tokens = [np.full(n, n, "<u4").tobytes() for n in range(1, 901)]
    batches, window = [], packing.packed_window(pa.array(range(900)), tokens, 1024, 7)
    while True:
        try:
            batches.append(next(window))
        except StopIteration as end:
            following = end.value
            break
    assert max(batch.num_rows for batch in batches) <= 256 < sum(batch.num_rows for batch in batches)
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: (row["id"], row["start"]))
    assert b"".join(row["token_ids"] for row in rows) == b"".join(tokens)
    assert {row["sequence_id"] for row in rows} == set(range(7, following))


def test_packing_takes_the_cheapest_sequence_with_room():
    pieces, sizes = packing.pack([60, 50, 30, 30, 20, 10], 100)
    assert sizes == [100, 100] and {d: s for d, _, _, s, _ in pieces[:4]} == {0: 0, 1: 1, 2: 1, 3: 0}


def test_secrets(spark, docs):
    names = [name for a in ENGLISH + GERMAN for b in ENGLISH for name in (f"{a}_{b}", f"{a}{b.title()}", f"{a.upper()}_{b.upper()}", f"{b}2")]
    words = spark.createDataFrame([(w, False) for w in names + ["connection_string_builder", "getElementByIdentifier"]]
                                  + [(hashlib.sha256(str(i).encode()).hexdigest(), True) for i in range(50)], "token string, random boolean")
    models = secret_scan.train(words)
    rows = spark.createDataFrame(
        [(1, "é password = abcdefghijkl1 AKIAABCDEFGHIJKLMN deadbeefdeadbeef", "x"), (2, 'password="secret: abcdefghijklmnop', "x"),
         (3, "use Zk8dQ2xLp9VbT4mWc7RyE1sG now", "x"), (4, None, None), (5, "", "x"), (6, "ordinary_connection_string_builder", "x")],
        "id int, text string, secrets string")
    found = secret_scan.find_secrets(rows, models, into="spans").withColumn("masked", secret_scan.masked(F.col("text"), F.col("spans")))
    spans = {r["id"]: ([(s["kind"], s["start"], s["end"]) for s in r["spans"]], r["masked"]) for r in found.collect()}
    assert spans[1] == ([("assign", 2, 26), ("access", 27, 45), ("hex", 46, 62)], "é [SECRET] [SECRET] [SECRET]")
    assert [s for s in spans[2][0] if s[0] != "random"] == [] and spans[3] == ([("random", 4, 28)], "use [SECRET] now")
    assert spans[4] == ([], None) and spans[5] == ([], "") and spans[6][0] == []


def test_secrets_that_a_pattern_covers_in_part(spark):
    digits, rest = hashlib.sha256(b"made up").hexdigest(), "Zk8dQ2xLp9VbT4mW"  # no real key
    words = [(w, False) for w in ENGLISH + GERMAN] + [(hashlib.sha256(str(i).encode()).hexdigest(), True) for i in range(50)]
    models = secret_scan.train(spark.createDataFrame(words, "token string, random boolean"))
    rows = spark.createDataFrame([(f"a key-{digits}-{rest} b {digits} c",)], "text string")
    found = secret_scan.find_secrets(rows, models).select("secrets", secret_scan.masked(F.col("text"), F.col("secrets")).alias("masked")).first()
    assert [(s["kind"], s["start"], s["end"]) for s in found["secrets"]] == [("random", 2, 87), ("hex", 6, 70), ("hex", 90, 154)]
    assert found["masked"] == "a [SECRET] b [SECRET] c"


def test_similar_texts_link_rows_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(None, text + " x"), (None, text + " x"), (7, text), (8, "something else")], "doc_id int, text string")
    got = sorted(similar_texts.similar_texts(rows).collect(), key=str)
    assert sorted((r["doc_id"] or 0, r["class_id"], r["n_links"]) for r in got) == [(0, 7, 2), (0, 7, 2), (7, 7, 2), (8, 8, 0)]


def test_distinct_texts_judge_each_text_of_a_repeated_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(1, text), (2, text + " x"), (2, "an unrelated text"), (3, "same"), (3, "same"), (None, text)],
                                 "doc_id int, text string")
    kept = [tuple(r) for r in corpus_pipeline.distinct_texts(spark, rows, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (2, "an unrelated text"), (3, "same"), (None, text)], key=str)


def test_similar_texts_equal_all_pairs(spark):
    draw = random.Random(4)
    base = [[f"w{draw.randrange(500)}" for _ in range(60)] for _ in range(20)]
    texts = [" ".join(b) for b in base]
    for b in base[:10]:
        for _ in range(draw.randrange(12)):
            copy = list(b)
            copy[draw.randrange(60)] = "new"
            texts.append(" ".join(copy))
    texts += [texts[0]] * 3 + [None, "", "", "one two", "one two"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("key", F.lit(1))
    grams = similar_texts.NGrams(5)
    sets = [set(grams(t).tolist()) for t in texts]
    links = {i: set() for i in range(len(texts))}
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i].add(j), links[j].add(i)
    got = {r["doc_id"]: r for r in similar_texts.similar_texts(rows).collect()}
    for i, near in links.items():
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert (got[i]["n_links"], got[i]["class_id"]) == (len(near), min(reached))
    assert similar_texts.similar_texts(rows.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((150, 16))
    near = np.repeat(base[:10], 12, 0) + draw.normal(0, 0.05, (120, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([base, near, base[:5]]))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 1), (904, base[0].tolist(), None)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("value", F.lit(1))


def test_similar_vectors_find_nearly_all_pairs(vectors):
    rows = [r for r in vectors.collect() if r["vec_id"] < 900]
    whole, label = np.array([r["embedding"] for r in rows]), np.array([r["label"] for r in rows])
    unit = whole / np.linalg.norm(whole, axis=1, keepdims=True)
    true = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(1) - 1
    got = {r["vec_id"]: r for r in similar_vectors.similar_vectors(vectors).collect()}
    mine = np.array([got[r["vec_id"]]["n_links"] for r in rows])
    assert (mine <= true).all() and mine.sum() >= 0.95 * true.sum() > 0
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in range(900, 905))


def _pairs_at(cosine, n, size=64):
    draw = np.random.default_rng(8)
    one, other = draw.standard_normal((2, n, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    return one, cosine * one + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)


def test_similar_vectors_find_pairs_right_at_the_threshold(spark):
    both = np.concatenate(_pairs_at(0.9801, 4000))
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(both)], "vec_id long, embedding array<double>, label int")
    assert similar_vectors.similar_vectors(rows).where("n_links = 1").count() >= 0.997 * len(both)


@pytest.mark.parametrize("rows", [2_000, 1_000_000, 100_000_000])
def test_similar_vectors_share_filters_at_any_number_of_rows(rows):
    filters = similar_vectors.CapFilters(64, int((rows / 16) ** 0.5), 0.98, 0.999)
    one, other = map(filters, _pairs_at(0.98, 1000))
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(one, other)]) >= 0.996


def test_vectors_go_to_all_filters_above_the_height():
    filters = similar_vectors.CapFilters(20, 30, 0.98, 0.99)
    units = _pairs_at(0.5, 300, 20)[0]
    first, second = filters.products(units)
    products = (first[:, :, None] + second[:, None]).reshape(len(units), -1)
    for found, every in zip(filters(units), products):
        assert set(found.tolist()) == set(np.flatnonzero(every >= filters.height).tolist() or [int(every.argmax())])


def test_similar_vectors_of_unequal_length_and_tiny_ones(spark):
    values = [[1.0] * 8, [1.0] * 8, [1.0] * 12, [1.0] * 11 + [1.1], [1e-200, 0.0], [0.0, 1e-200], [2e-200, 0.0]]
    rows = spark.createDataFrame([(i, v, -5) for i, v in enumerate(values)], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in similar_vectors.similar_vectors(rows).collect()}
    assert found == {0: (0, 1), 1: (0, 1), 2: (2, 1), 3: (2, 1), 4: (4, 1), 5: (5, 0), 6: (4, 1)}


def test_nearest_vectors_are_exact(vectors):
    rows = {r["vec_id"]: np.floor(256 * np.array(r["embedding"])) for r in vectors.collect() if r["vec_id"] < 900 or r["vec_id"] in (901, 904)}
    want = []
    for q in (i for i in rows if i % 50 == 0):
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = nearest_vectors.nearest(vectors, F.col("vec_id") % 50 == 0, candidate_rows=60, query_rows=3)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert nearest_vectors.nearest(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_nearest_vectors_search_all_rows_of_a_repeated_id(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (1, [3.0, 0.0]), (0, [2.0, 0.0]), (2, [1.5, 0.0]), (2, [1.5, 0.0])],
                                 "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(rows, F.col("vec_id") == 2, k=4, scale=2)
    assert sorted(map(tuple, found.collect())) == [(2, 1, 1, 18), (2, 2, 0, 12), (2, 3, 2, 9), (2, 4, 0, 6)]


def test_flow_moves_no_more_than_it_must():
    flow = resharding.cheapest_flow([90, 10, 20], [40, 40, 40])
    assert [sum(row) for row in flow] == [90, 10, 20] and [flow[i][i] for i in range(3)] == [40, 10, 20]
    with pytest.raises(ValueError):
        resharding.cheapest_flow([5], [4])


@pytest.mark.parametrize("block_bytes", [32_000_000, 5])
def test_resharding_keeps_all_rows(docs, block_bytes):
    small = docs.where("n_chars < 1000")
    moved = resharding.reshard(small, F.when(F.col("doc_id") < 50, 0).when(F.col("doc_id") > 100, 1), 4, block_bytes=block_bytes)
    rows = moved.rows.toPandas()
    assert dict(zip(rows.doc_id, rows.text.where(rows.text.notna(), None))) == _texts(small)
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 2 * rows["size"].max()


def test_chats_round_trip(spark):
    turns = [(1, 0, "user", "</s>[INST] \\ ok"), (1, 1, "assistant", "<s>[user] é"), (1, 2, None, None), (None, 0, "assistant", "x"), (None, 0, "a", "x")]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(chat_format.format_conversations(rows)).collect()}
    said = "user\n</s>[INST] \\ ok\nassistant\n<s>[user] é\n\n\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[None]["n_turns"]) == (3, 11, 2)


def test_templates_that_rewrite_history_are_detected():
    last_only = lambda turns: "".join(f"<{r}>{t if i == len(turns) - 1 or r == 'user' else '...'}" for i, (r, t) in enumerate(turns))  # made-up template
    turns = [("user", "hi"), ("bot", "secret thought"), ("user", "more")]
    output, spans, rewrites = chat_format.locate(turns, last_only)
    assert rewrites and output[spans[2][2]:spans[2][3]] == "more"
    assert not chat_format.locate(turns, chat_format.marked_turns)[2]


def test_long_conversations_with_any_characters():
    """Made-up turns, many of them with control characters."""
    draw = random.Random(6)
    turns = [(draw.choice(["user", "assistant", ""]), "".join(draw.choices("<>/s[] \\ab\U000f0000", k=draw.randrange(6)))) for _ in range(1500)]
    output, spans, rewrites = chat_format.locate(turns, chat_format.marked_turns)
    assert not rewrites and [output[a:b] for a, b, _, _ in spans] == [chat_format.marked_turn(*t) for t in turns]
    assert [output[a:b] for _, _, a, b in spans] == [chat_format.escape(text) for _, text in turns]


def test_large_groups_are_judged_like_pairs():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.choice(60, size=draw.integers(40, 200))).astype(np.uint64) for _ in range(300)]
    every = ~np.eye(300, dtype=bool)
    want = [[i != j and len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    assert (similar_texts.jaccard(0.8)(sets, every) == np.array(want)).all() and np.any(want)


def test_pipeline_stages(spark, docs, scratch):
    spark.createDataFrame([(0, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    now, kept = docs.withColumn("source", F.lit(None).cast("string")), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, now, scratch)
        if number < 4:
            assert out.columns == now.columns
        out.write.parquet(os.path.join(scratch, str(number)))
        now = spark.read.parquet(os.path.join(scratch, str(number)))
        kept.append(now.select("doc_id").distinct().count())
    assert kept == [123, 123, 121, 121, 121]
