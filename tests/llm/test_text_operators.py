"""The text operators on small made-up rows, compared with plain computations."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabflow.llm import adaptive_rules, bpe, chat_windows, jaccard_join, language, mixing, nearest, quality, sharding, substring_dedup
from tabflow.llm.components import connected_components

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    """Invented words."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmnop"), rng.integers(3, 9))) for _ in range(n))


def rows(spark, texts):
    table = [(i, t, "aa" if i % 2 else "bb", None if i % 5 == 4 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(table, DOC)


ODD = [None, "", " \n\t ", "word", "###", "é" * 40_000, "a b " * 20_000]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def test_repeated_passages_keep_one_occurrence(spark):
    passage = prose(1, 80)
    clean = [prose(i, 120) for i in range(10, 14)]
    texts = [*clean, f"{prose(2, 30)} {passage} {prose(3, 30)}", f"{prose(4, 33)} {passage} {prose(5, 20)}", *ODD]
    out = {r.doc_id: r for r in substring_dedup.remove_repeats(rows(spark, texts)).collect()}
    assert [out[i].text for i in range(4)] == clean
    cut = [out[i].removed_chars for i in (4, 5)]
    assert min(cut) == 0 and max(cut) > 0.7 * len(passage)
    assert out[6].text is None and out[7].text == ""


def test_repeated_passages_of_short_words_go_too(spark):
    short = lambda seed, n: " ".join(w[:3] for w in prose(seed, n).split())
    texts = [f"{short(1000 + i, 30)} {short(i // 2, 52)} {short(2000 + i, 30)}" for i in range(80)]
    out = substring_dedup.remove_repeats(rows(spark, texts)).filter("removed_chars > 0")
    assert out.count() >= 36


def test_repeats_of_an_empty_table(spark, empty):
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 200).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (20, 90, 150)]
    far = " ".join(base[:100] + prose(9, 100).split())
    texts = [" ".join(base), " ".join(base), *near, far, prose(3, 50), "two words", "two words", None, ""]
    sets = [set(jaccard_join.shingle_set(t).tolist()) for t in texts]
    alike = lambda a, b: not a and not b or len(a & b) >= 0.8 * len(a | b)
    expected = [sum(alike(a, b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    out = {r.doc_id: r for r in jaccard_join.near_duplicates(rows(spark, texts)).collect()}
    assert [out[i].n_links for i in range(len(texts))] == expected
    assert len({out[i].class_node for i in range(5)}) == 1 and out[5].class_node != out[0].class_node
    kept = {r.doc_id for r in jaccard_join.keep_one_each(rows(spark, texts)).collect()}
    assert kept == {0, 5, 6, 7, 9}


def test_near_duplicates_in_blocks_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    base = prose(1, 300).split()
    texts = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(10, 280, 20)]
    out = jaccard_join.near_duplicates(rows(spark, texts)).collect()
    assert {r.n_links for r in out} == {len(texts) - 1}


def test_a_chain_of_edited_copies_is_one_class(spark):
    # Each text shares 0.83 of its windows with the next one, and too few with those further on.
    words = prose(1, 1200).split()
    texts = [" ".join(words[k : k + 200]) for k in range(0, 1000, 18)]
    out = {r.doc_id: r for r in jaccard_join.near_duplicates(rows(spark, texts)).collect()}
    assert [out[i].n_links for i in range(len(texts))] == [1] + [2] * (len(texts) - 2) + [1]
    assert len({r.class_node for r in out.values()}) == 1


def test_components_of_stars_and_chains(spark):
    star = [(5, k) for k in (1, 3, 8, 9)]
    order = np.random.default_rng(2).permutation(np.arange(100, 140)).tolist()
    links = spark.createDataFrame(star + list(zip(order, order[1:])) + [(50, 50), (60, 61), (61, 60)], "a long, b long")
    roots = sorted(tuple(r) for r in connected_components(links).select("node", "root").collect())
    assert roots == [(k, 1) for k in (1, 3, 5, 8, 9)] + [(60, 60), (61, 60)] + [(k, 100) for k in range(100, 140)]
    assert connected_components(links.limit(0)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    letters = {"xx": "abcdefg", "yy": "hijklmn"}
    rng = np.random.default_rng(3)
    texts = [(i, " ".join("".join(rng.choice(list(v), 5)) for _ in range(8)), k) for i in range(60) for k, v in letters.items()]
    docs = spark.createDataFrame([*texts, (99, None, "xx"), (99, "abc", None), (99, "12 !", None)], "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id < 40"))
    told = docs.filter("doc_id >= 40").select("lang", "text", language.predict(spark, model, F.col("text")).alias("t")).collect()
    assert all(r.t.lang == r.lang for r in told if r.lang and r.text)
    assert [r.t.lang for r in told if not r.text or r.text == "12 !"] == ["und", "und"]


def test_language_of_an_empty_model(spark, empty):
    model = language.train(empty)
    assert rows(spark, ["abc", None]).select(language.predict(spark, model, F.col("text")).alias("t")).first().t.lang == "und"


def test_quality_ranks_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = quality.run_quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = scores.filter("held_out").join(labels, "doc_id").toPandas()
    good, bad = (held[held.quality == k].score.to_numpy() for k in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() >= 0.95


def test_quality_scores_odd_texts_and_labels(spark):
    docs = rows(spark, [prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "$$ #") for i in range(40)] + ODD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, quality int")
    out = quality.score(docs, quality.train(docs, labels)).collect()
    assert len(out) == 40 + len(ODD) and all(0 <= r.score <= 1 for r in out)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_equals_the_whole_text(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    shared = prose(1, 400)
    texts = [t or "" for t in ODD] + [f"{prose(2, 90)}\n\n{shared}", f"X, {shared}  <|endoftext|> é don't", "́a ́b" * 300, "x\t\n y\u3000 z! \x1c?\r\n" * 300]
    encoder = bpe.ChunkEncoder(tokenizer)
    for text in texts:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    before = encoder.encoded
    encoder.encode(f"{prose(5, 10)} {shared}")
    assert encoder.encoded - before < len(bpe.split_text(shared)) / 2


def test_tokens_are_handed_on_in_small_arrays():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [prose(i, 400) for i in range(200)] + [None, ""]
    parts = list(bpe.token_arrays(bpe.ChunkEncoder(tokenizer), pa.array(texts)))
    longest = max(len(t or "") for t in texts)
    assert len(parts) > 2 and all(len(p.values) <= bpe.AT_ONCE + longest for p in parts)
    assert [ids for p in parts for ids in p.to_pylist()] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_decoding_arrays_equals_the_tokenizer(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in [*ODD, "X, <|endoftext|> é don't", prose(3, 50)]]
    decoder = bpe.Decoder(tokenizer)
    assert (decoder.names is not None) == (tokenizer.decoder is None)
    told = decoder.decode_all(pa.array(ids, pa.list_(pa.int32())).slice(1))
    assert told.to_pylist() == [tokenizer.decode(i, skip_special_tokens=False) for i in ids[1:]]


def test_flow_meets_overlapping_quotas_with_least_repetition():
    taken = mixing.route({("a",): 10, ("a", "b"): 10, (None,): 5}, {"a": 12, "b": 8, None: 9})
    assert taken == {("a",): 10, ("a", "b"): 10, (None,): 9}
    assert mixing.share_out({"a": 1, "b": 100}, {"a": 1, "b": 1}, 50) == {"a": 2, "b": 48}


def test_mix_takes_near_the_target_of_each_source(spark):
    docs = rows(spark, [prose(i, 5 + i % 40) for i in range(600)] + ODD)
    mixed, sizes, quotas = mixing.mix_by_source(docs.withColumn("size", mixing.count_words("text")))
    taken = {r.source: r.t for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("t")).collect()}
    assert mixed.count() == 607 and mixed.filter("copies > 2").count() == 0
    largest = mixed.agg(F.max("size")).first()[0]
    assert all(abs(taken[s] - quotas[s]) <= largest for s in sizes)


def test_shards_are_even_and_keep_groups(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 8).alias("size"), (F.col("id") % 2500).alias("text"))
    keyed = docs.withColumn("key", sharding.sort_key(F.col("text"), F.col("doc_id")))
    out = sharding.shard_by_bytes(keyed, 7, part_bytes=10_000).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 0.07 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard")["slot"])
    assert (out.groupby("text")["shard"].nunique() > 1).sum() == 0


def test_a_group_above_a_shard_is_split(spark):
    keyed = spark.range(3000).select(F.lit(10).alias("size"), sharding.sort_key(F.lit("same"), F.col("id")).alias("key"))
    assert sharding.shard_by_bytes(keyed, 3).groupBy("shard").count().agg(F.max("count")).first()[0] <= 1035
    assert sharding.shard_by_bytes(keyed.limit(0), 3).count() == 0


def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark):
    vectors = np.random.default_rng(1).standard_normal((1500, 24))
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (None, [1.0] * 24), (2004, [1.0])]
    out = nearest.nearest(df := spark.createDataFrame(table + odd, "vec_id long, vector array<double>"), df.filter("vec_id % 20 = 0"), 10).toPandas()
    found = 0
    for query, near in out[out.query_id < 2000].groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        found += len(set(near.vec_id) & set(np.argsort(-scores)[:10]))
        assert list(near.sort_values("rank").score) == sorted(near.score, reverse=True)
    assert found >= 0.9 * 750 and out.vec_id.max() < 2000


def test_chat_windows_read_back_to_their_turns(spark):
    # Made-up turns, some of them with the template's own marks.
    marks = "<|im_end|>\n<|im_start|>assistant ok <\\| <"
    turns = [(1, 0, "system", "be kind"), *[(1, i, "assistant" if i % 2 == 0 else "user", f"{prose(i, 12)} {marks}") for i in range(1, 30)]]
    turns += [(2, 0, "user", None), (2, 0, "user", None), (2, None, "a\nb\\n", "x"), (None, 1, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.chat_windows(table, 150, 40)
    first = windows.filter("conv_id = 1").orderBy("window").collect()
    assert len(first) > 3 and all(w.formatted.startswith("<|im_start|>system\nbe kind<|im_end|>\n") for w in first)
    assert all(w.n_repeated >= 1 for w in first[1:])
    told = {r.conv_id: r for r in chat_windows.conversation_digests(table, 150, 40).collect()}
    whole = "".join(f"{r}\n{t}\n" for _, _, r, t in turns[:30])
    learned = "".join(t for _, _, r, t in turns[:30] if r == "assistant")
    assert told[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert told[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert told[2].n_turns == 3 and told[2].turns_sha256 == hashlib.sha256(b"a\nb\\n\nx\nuser\n\nuser\n\n").hexdigest()


def test_rules_reject_short_lines_that_repeat_between_others(spark):
    texts = [prose(i, 40) for i in range(60)] + ["\n".join(f"{prose(100 + i, 6)}\nRead more" for i in range(20))]
    measured = adaptive_rules.measure(rows(spark, texts))
    out = {r.doc_id: r for r in adaptive_rules.judge(measured, adaptive_rules.limits(measured)).collect()}
    assert out[60].n_lines == 40 and out[60].n_dup_lines == 19
    assert not out[60].base_failed and not out[60].kept and all(out[i].kept for i in range(60))


def test_rules_measure_and_adapt(spark, empty):
    texts = [prose(i, 40) for i in range(60)] + [prose(1, 60).replace(" ", " # "), "one two three four five six " * 5, *ODD]
    measured = adaptive_rules.measure(rows(spark, texts))
    out = {r.doc_id: r for r in adaptive_rules.judge(measured, adaptive_rules.limits(measured)).collect()}
    assert all(out[i].kept for i in range(60)) and not out[60].kept and not out[60].base_failed
    assert out[61].n_repeat_words == 30 and out[61].base_failed
    assert all(out[i].n_words == 0 and out[i].base_failed for i in (62, 63, 64))
    nothing = adaptive_rules.measure(empty)
    assert adaptive_rules.judge(nothing, adaptive_rules.limits(nothing)).count() == 0


def test_a_text_is_judged_alike_in_any_company(spark):
    docs = rows(spark, [prose(i, 30) for i in range(20)])
    model = language.train(docs)
    told = lambda texts: [r.t for r in rows(spark, texts).coalesce(1).orderBy("doc_id").select(language.predict(spark, model, F.col("text")).alias("t")).collect()]
    assert told(["ab cd"]) == told(["zz ab", "ab cd", "x"])[1:2] == told(["", "ab cd"])[1:]


def test_equal_vectors_come_in_order_of_their_ids(spark):
    rng = np.random.default_rng(8)
    for _ in range(5):
        vectors = np.repeat(rng.standard_normal((12, 24)), 5, axis=0)
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>").coalesce(1)
        out = nearest.nearest(table, table.filter("vec_id = 0"), 59).orderBy("rank").collect()
        scores = {i: sum(a * b for a, b in zip(vectors[i], vectors[0])) for i in range(60)}
        groups = sorted({i // 5 for i in range(60)}, key=lambda g: -scores[g * 5])
        assert [r.vec_id for r in out] == [i for g in groups for i in range(g * 5, g * 5 + 5) if i]


def test_vectors_to_verify_lie_in_the_narrowest_windows_that_hold_enough():
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.standard_normal((150, 6)), 2, axis=0) * rng.choice([1.0, 5.0], (300, 1))
    index, queries = nearest.CollisionIndex(vectors), vectors[::9]
    own = queries * (index.longest / np.linalg.norm(queries, axis=1))[:, None] @ index.lines
    placed = np.empty((nearest.LINES, 300))
    np.put_along_axis(placed, np.argsort(index.ranks, axis=1), index.places, axis=1)
    for least in (1, 40, 300):
        for place, found in zip(own, index.candidates(queries, least)):
            reach = nearest.WIDTHS[:, None, None] * index.spread
            inside = (placed >= place[:, None] - reach) & (placed <= place[:, None] + reach)
            held = inside.sum(axis=1) >= int(nearest.COLLISIONS * nearest.LINES)
            enough = [h for h in held if h.sum() >= least]
            assert found.tolist() == (np.flatnonzero(enough[0]) if enough else np.arange(300)).tolist()


def test_best_scores_keep_ties_and_put_missing_ones_last():
    scores, ids = np.array([1.0, np.nan, 3.0, 1.0, 1.0, 2.0]), np.array([9, 1, 4, 7, 7, 5])
    assert [nearest.best_first(scores, ids, k).tolist() for k in (1, 3, 4)] == [[2], [2, 5, 3], [2, 5, 3, 4]]
    assert nearest.best_first(scores, ids, 6).tolist() == [2, 5, 3, 4, 0, 1]
    assert nearest.best_first(scores[:0], ids[:0], 3).tolist() == []


def test_quality_without_labels(spark, empty):
    docs, labels = rows(spark, ["a b", None]), spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score(docs, quality.train(docs, labels)).collect()] == [0.5, 0.5]
    assert quality.score(empty, quality.train(empty, labels)).count() == 0


def test_a_tokenizer_that_joins_words_is_repaired(monkeypatch):
    """A made-up tokenizer whose tokens depend on the word before: chunks are joined until they agree."""
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    class Encoded:
        def __init__(self, ids):
            self.ids = ids

    class Joining:
        def encode_batch_fast(self, texts, add_special_tokens):
            return [Encoded(whole.encode(t.replace("ab cd", "abcd"), add_special_tokens=False).ids) for t in texts]

    monkeypatch.setattr(bpe, "cut_points", lambda codes, *_: [*range(6, len(codes), 6), len(codes)])
    for text in ("xy ab cd zz ab cd", "ab cd", "ab ab cd cd ab"):
        assert bpe.ChunkEncoder(Joining(), by_words=False).encode(text).tolist() == Joining().encode_batch_fast([text], False)[0].ids


CLASHING = ["spans", "node", "size", "copies", "features", "probability", "prediction", "score", "removed_chars", "text_key", "label", "class_node"]


def test_pipeline_stages_take_odd_rows_and_clashing_columns(spark, empty):
    texts = [prose(i % 30, 60) for i in range(60)] + ODD[:6]
    docs = rows(spark, texts).union(spark.createDataFrame([(None, "ab cd " * 9, None, None, None), (3, texts[3], "aa", "s0", 5)], DOC))
    marked = docs.withColumns({c: F.lit("own") for c in CLASHING})
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, marked, "")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == marked.columns, name
        assert out.count() > 20 and all(out.filter(F.col(c) != "own").count() == 0 for c in CLASHING), name
        assert stage(spark, empty, "").count() == 0


def test_limits_of_small_groups_lean_on_their_language(spark):
    # Made-up measures: one source with 5 documents of longer words, one with 400 ordinary ones.
    columns = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, base_failed boolean"
    table = [(i, "aa", "big", 100, 500 + i % 7, 0, 5, 0, False) for i in range(400)] + [(900 + i, "aa", "small", 100, 900, 0, 5, 0, False) for i in range(5)]
    table += [(999, "aa", "big", 12, 95, 0, 5, 0, False), (998, "aa", "big", 100, 792, 0, 5, 0, False)]
    measured = spark.createDataFrame(table, columns)
    bounds = {r.limits_source: r.word_length_limits for r in adaptive_rules.limits(measured).collect()}
    middle = {k: (v.low + v.high) / 2 for k, v in bounds.items()}
    assert 5.0 < middle["big"] < 5.1 < middle["small"] < 5.3
    kept = {r.doc_id: r.kept for r in adaptive_rules.judge(measured, adaptive_rules.limits(measured)).collect()}
    # The same word length passes in a text of 12 words and fails in one of 100.
    assert kept[0] and kept[999] and not kept[998]


@pytest.mark.parametrize("chunk", ["", " ", " a b\nc", "a  b", "a \n b\n\nc ", "a\t b\r\nc", "a\0b \0 c", "　 a  b", " ends \n"])
def test_quick_word_split_equals_the_pattern(chunk):
    assert [w for w in bpe.split_words(chunk) if w] == [w for w in bpe.WORD_START.split(chunk) if w]
