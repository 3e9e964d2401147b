"""Corpus operators against plain Python, on small rows made up for these tests, odd ones included."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from driftwood.llm import labels, mixing, neighbours, packing, quality, quotes, sharding, simhash, token_files, toxicity
from driftwood.llm.merkle import edited_paragraphs, leaves, likeness, merkle_tree
from driftwood.llm.tokens import TextEncoder, tokenizer_file
from driftwood.llm.workers import held

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, root string"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls everywhere, empty and long texts, repeated rows, and columns named like those that operators add."""
    words = np.random.default_rng(5).choice([f"w{k}" for k in range(500)], (40, 60))
    texts = [" ".join(w) + "." for w in words]
    rows = [(k, t, "en", f"s{k % 3}", len(t), "x", None, "y") for k, t in enumerate(texts)]
    rows += [(50, None, None, None, None, None, None, None), (51, "", "en", "s0", 0, "x", "z", "y"),
             (52, " \n\t", None, "s1", 3, None, None, None), (53, texts[0] + " more", "en", None, 9, "x", "z", "y"),
             (54, "é word " * 30_000, "fr", "s2", 1, "x", "z", "y"), (None, texts[1], "en", "s0", 5, "x", "z", "y")]
    return spark.createDataFrame(rows + rows[:2], SCHEMA)


def test_mix_meets_targets_and_caps(spark, docs):
    count = F.coalesce(F.size(F.split(F.trim("text"), r"\s+")), F.lit(0)).cast("long")
    rows = mixing.mix(docs, mixing.turn_weights(docs), count).toPandas()
    assert len(rows) == docs.count() and (rows.taken <= 3 * rows["size"]).all()
    by = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert np.allclose(by.target.sum(), by["size"].sum()) and (abs(by.taken - by.target) <= 1).all()
    assert mixing.mixed_documents(docs, mixing.turn_weights(docs)).columns == docs.columns
    assert mixing.mix(docs.limit(0), mixing.turn_weights(docs), count).count() == 0


def test_near_duplicates_match_brute_force(docs):
    found = simhash.near_duplicates(docs).toPandas()
    prints = found.fingerprint.to_numpy().view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    for _ in range(6):
        near = (near.astype(int) @ near) > 0
    ids = found.doc_id.fillna(np.inf).to_numpy()
    assert (np.where(near, ids, np.inf).min(1) == found.component_id).all()
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == found.component_id.nunique()
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_fingerprint_of_odd_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One  TWO") == simhash.fingerprint("one\ntwo") != 0


def test_spanning_links_join_what_all_pairs_join():
    from driftwood.llm.vantage import VantageForest
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 3_000, np.uint64)
    near = base ^ (np.uint64(1) << rng.integers(0, 64, 3_000).astype(np.uint64)) ^ np.uint64(5)
    values = np.unique(np.concatenate([base, near]))
    forest = VantageForest.grow(values, len(values) * 4, 3)
    row, leaf = forest.leaves(values)
    homes = [set() for _ in values]
    for r, at in zip(row, leaf):
        homes[r].add(at)
    pairs = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
    assert len(pairs) >= 2_900 and all(homes[a] & homes[b] for a, b in pairs)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_give_the_tokenizers_ids(name):
    encoder = TextEncoder(tokenizer_file(name))
    odd = [None, "", "a's it's 'sfoo x² x²3", "foo.bar  baz \n\n q\t r\x1cs", "İx <|endoftext|> Σας", "中文 字。abc中", "\x85a b"]
    assert list(encoder.encode(odd)) == [encoder._encode([t or ""])[0] for t in odd]


def test_token_files_round_trip(spark, docs, tmp_path):
    path, tokenizer = os.path.join(tmp_path, "tokens"), tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, tokenizer)
    back = token_files.read_token_files(spark, path).toPandas().sort_values("start")
    assert (back.start + back.n_tokens).tolist()[:-1] == back.start.tolist()[1:] and back.start.iloc[0] == 0
    assert back.doc_id.dropna().is_monotonic_increasing
    encoder, end = TextEncoder(tokenizer), np.zeros(1, "<u4").tobytes()
    assert sorted(map(bytes, back.ids)) == sorted(x + end for x in encoder.encode(r.text for r in docs.collect()))
    long = token_files.read_document(spark, path, 54).toPandas()
    assert [bytes(x) for x in long.ids] == [bytes(x) for x in back[back.doc_id == 54].ids] and long.n_tokens.sum() > 60_000
    assert token_files.read_document(spark, path, 55).isEmpty()


def test_sequences_lie_in_buckets_of_equal_length(docs, tmp_path):
    path, packed = os.path.join(tmp_path, "packed"), packing.pack(docs, tokenizer_file("word_bpe_49k.json"))
    stored = packing.in_buckets(packed, path)
    assert stored.dtypes == packed.dtypes and sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, packed.collect()), key=repr)
    lengths = {r[0] for r in packed.select("length").distinct().collect()}
    assert {f"length={n}" for n in lengths} == {name for name in os.listdir(path) if name.startswith("length=")}
    assert packing.in_buckets(packed.limit(0), path + "_empty").isEmpty()


def test_packing_cuts_documents_into_powers_of_two(docs):
    pieces = packing.pack(docs.where("doc_id > 1"), tokenizer_file("word_bpe_49k.json")).toPandas()
    assert (pieces.length & (pieces.length - 1) == 0).all() and pieces.length.max() == 2048
    assert (pieces.ids.map(len) == 4 * pieces.length).all() and pieces.sequence_id.is_unique
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()


def test_pipeline_ends_in_sequences_that_hold_their_tokens(spark, docs):
    last = corpus_pipeline.STAGES[-1][1](spark, docs.where("doc_id < 5").dropDuplicates(["doc_id"]), "").toPandas()
    texts = {r.doc_id: r.text for r in docs.where("doc_id < 5").collect()}
    encoder, end = TextEncoder(tokenizer_file("word_bpe_49k.json")), np.array([packing.END_ID], "<u4").tobytes()
    ids = {k: b"".join(map(bytes, g.sort_values("start").ids)) for k, g in last.groupby("doc_id")}
    assert ids == {k: x + end for k, x in zip(texts, encoder.encode(texts.values()))}


def test_a_worker_keeps_one_object():
    made = []
    for key in ("a", "a", "b", "a"):
        held(key, lambda: made.append(key) or object())
    assert made == ["a", "b", "a"]


def test_shards_are_even_and_slots_gapless(docs):
    placed = sharding.shard(docs.select("doc_id", "lang", "source", "n_chars"), ["source", "n_chars"], ["doc_id"], 7).toPandas()
    sizes = placed.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 7
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))


def test_shards_tell_strings_apart_that_begin_alike(spark):
    names = [None, "common_crawl_a", "common_crawl_b", "common_crawl_c"]
    rows = spark.createDataFrame([(k, names[k % 4]) for k in range(200)], "doc_id long, source string")
    placed = sharding.shard(rows, ["source"], ["doc_id"], 4).toPandas()
    assert [set(g.source.fillna("none")) for _, g in placed.groupby("shard")] == [{n or "none"} for n in names]


def test_trees_locate_edits(spark):
    text = "One. Two.\nThree.\n\nFour.\nFive."
    cases = [(text, text.replace("Five", "5"), [(1, 1)]), (text, text, []), (None, "", []), (text, text + "\nSix.", [(1, 1), (1, 2)])]
    rows = spark.createDataFrame([c[:2] for c in cases], "a string, b string").select(merkle_tree(F.col("a")).alias("a"), merkle_tree(F.col("b")).alias("b"))
    got = rows.select(edited_paragraphs(F.col("a"), F.col("b")), F.col("a.root") == F.col("b.root"), likeness(leaves(F.col("a")), leaves(F.col("b")))).collect()
    assert [[tuple(x) for x in r[0]] for r in got] == [c[2] for c in cases]
    assert [r[1] for r in got] == [False, True, True, False] and got[1][2] == 1.0 > got[0][2] > 0.5


def test_replies_follow_what_they_quote(spark):
    # Mail turns made up for this test.
    turns = [(1, 0, "Shall we meet?\nAt noon."), (1, 1, "> Shall we\n> meet?\n> At noon.\n\nYes."), (1, 2, "Other topic"),
             (1, 3, "> > At noon.\n> yes.\nFine"), (None, 0, "> Yes."), (1, None, None), (2, 0, "")]
    rows = quotes.reply_order(spark.createDataFrame(turns, "conv_id long, turn long, text string")).collect()
    one = {r.turn: r for r in rows if r.conv_id == 1 and r.turn is not None}
    assert len(rows) == len(turns) and [one[k].parent for k in range(4)] == [None, 0, None, 1]
    assert one[3].root == 0 and one[3].depth == 2 and one[3].own_text == "Fine" and one[3].reply_no < one[2].reply_no


def test_deeper_quotations_link_where_outer_ones_do_not(spark):
    # Mail turns made up for this test.
    turns = [(1, 0, "Shall we meet?"), (1, 1, "Who else comes?"), (1, 2, "> > Shall we meet?\nYes"), (1, 3, "> Bob wrote:\n> > > Who else comes?\nAnn"),
             (1, 4, "> Who else comes?\n> > Shall we meet?\nBob")]
    rows = quotes.reply_order(spark.createDataFrame(turns, "conv_id long, turn long, text string")).collect()
    assert {r.turn: r.parent for r in rows} == {0: None, 1: None, 2: 0, 3: 1, 4: 1}


def test_vectors_meet_those_of_their_length(spark):
    rows = [(k, [1.0, float(k)]) for k in range(5)] + [(k, [float(k)]) for k in (10, 11)] + [(20, [1.0] * 3)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), 2).collect()
    near = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        near.setdefault(r.query_id, []).append(r.vec_id)
    assert near == {0: [1, 2], 1: [4, 3], 2: [4, 3], 3: [4, 2], 4: [3, 2], 10: [11], 11: [10]}


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 8))
    vectors[50:90] = vectors[50]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).toPandas()
    hits = 0
    for q, near in found.groupby("query_id"):
        score = (vectors * vectors[q]).sum(1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(400), -score))[:5]) & set(near.vec_id))
    assert found.query_id.nunique() == 20 and hits >= 0.9 * 100


@pytest.mark.parametrize("n", [2, 19, 21, 40])
def test_few_vectors_still_have_their_neighbours(n):
    vectors = np.random.default_rng(n).normal(size=(n, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = pd.DataFrame({"id": [*range(n)] * 2, "vector": [*vectors] * 2, "is_query": [False] * n + [True] * n})
    found = neighbours.nearest_in_shard(rows, 20)
    assert (found.groupby("query_id").size() == min(20, n - 1)).all() and found.query_id.nunique() == n


def test_models_tell_classes_apart_and_take_any_text(spark, docs):
    # Insults and junk made up for this test.
    rng = np.random.default_rng(3)
    plain = [" ".join(rng.choice([f"calm{k}" for k in range(80)], 40)) + "." for _ in range(300)]
    rude = [t.replace(" ", " blockhead ", 2) for t in plain[:100]]
    junk = [t.upper().replace(" ", " !!$ ") for t in plain[:100]]
    learn = lambda bad: spark.createDataFrame([(t, 0) for t in plain[100:]] + [(t, 1) for t in bad], "text string, label int")
    new = spark.createDataFrame([("calm3 calm4 blockhead calm5 blockhead",), ("calm3 calm4 calm5 calm6",)], "text string")
    scores = [r[0] for r in new.select(toxicity.ToxicityModel.fit(learn(rude)).score(F.col("text"))).collect()]
    assert scores[0] > 0.7 > 0.3 > scores[1]
    good = learn(junk).withColumn("label", 1 - F.col("label"))
    assert quality.good_documents(spark.createDataFrame([(junk[0],), (plain[5],)], "text string"), good).count() == 1
    for keep in (toxicity.civil_documents, quality.good_documents):
        assert keep(docs, good).columns == docs.columns
        assert 0 <= keep(docs, good.limit(0)).count() <= docs.count()


def test_scores_mean_the_same_when_a_class_is_sampled(spark, monkeypatch):
    # Texts of the same words in any order: nothing tells the classes apart, so a score is the share of label 1.
    rng = np.random.default_rng(4)
    rows = [(k, " ".join(rng.permutation(["one", "two", "three", "four", "five", "six", "seven", "eight"]))) for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("label"))
    monkeypatch.setattr(labels, "SAMPLE_ROWS", 80)
    sample = labels.labelled_sample(docs, classes)
    assert sample.count() == 160 and abs(sample.agg(F.sum("weight")).first()[0] - 160) < 1e-6
    toxic = docs.limit(1).select(toxicity.ToxicityModel.fit(sample).score(F.col("text"))).first()[0]
    measured = sample.select(quality.with_statistics(sample).alias("statistics"), "label", "weight")
    good = measured.limit(1).select(quality.QualityModel.fit(measured).score(F.col("statistics"))).first()[0]
    assert 0.05 < toxic < 0.2 and 0.05 < good < 0.2


def test_only_near_copies_are_learned_from_as_one_text(spark):
    # Remarks made up for this test.
    short = [(f"remark{k} about topic{k}.", k % 2, 1.0) for k in range(60)]
    long = " ".join(f"word{k}" for k in range(400))
    copies = [(long + " end.", 0, 1.0), (long.upper() + "  end.", 0, 2.0), (long + " end.", 1, 1.0)]
    found = toxicity.families(spark.createDataFrame(short + copies, "text string, label int, weight double")).toPandas()
    assert len(found) == 62 and found.family.nunique() == 61 and found.weight.sum() == 64


def test_training_pieces_come_from_the_whole_text(spark):
    text = "".join(chr(0x4E00 + k) for k in range(20_000))
    rows = spark.createDataFrame([(text, 1), (text[:50], 2), (text[:3_001], 3)], "text string, seed long")
    long, short, edge = [r[0] for r in rows.select(toxicity.spread_pieces(F.col("text"), F.col("seed"))).collect()]
    assert short == text[:50] and len(long) == len(set(long)) == len(edge) == 3_000
    assert {(ord(c) - 0x4E00) // 2_000 for c in long} == set(range(10))
