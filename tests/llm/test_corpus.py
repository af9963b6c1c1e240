"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import backoff_lm, byte_bpe, exact_top_k, language_id, mixing, near_duplicates, projected_neighbours, token_shards, toxicity, url_templates
from ledgerlens.llm.jobs import URL_RULES, tokenizer_path
from ledgerlens.session import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, text_ string"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 60)
    near = base[:30] + ["changed"] + base[31:]
    texts = [None, "", " \n\t", "one", "One ", "a b c d", " ".join(base), " ".join(base).upper(), " ".join(near), " ".join(near[4:]),
             "é" * 3 + " 漢字 🙂\u00a0x", "long" + "ab" * 30_000, " ".join(words(2, 30_000)), *(" ".join(words(s, 40)) for s in range(3, 30))]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_near_duplicates_match_all_pairs(docs):
    texts = {r.doc_id: tokens(r.text) for r in docs.collect()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) for i, w in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_rows_and_rows_without_id(spark):
    one, two, three = (" ".join(words(s, 50)) for s in (101, 102, 103))
    rows = [(1, one), (1, one), (1, one), (2, two), (2, three), (None, one), (None, " ".join(words(104, 50))), (3, ""), (3, ""), (4, two + " more")]
    df = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    found = near_duplicates.near_duplicate_groups(df).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found if r.kept) == [(0, 0), (1, 1), (2, 2), (2, 2), (3, 3)]
    left = dict(corpus_pipeline.STAGES)["near duplicates"](spark, df, "").collect()
    assert sorted(r.text for r in left if r.doc_id != 2) == sorted(["", one, rows[6][1]]) and len(left) == 5 and three in {r.text for r in left}
    repeats = spark.createDataFrame([(i, " ".join(words(s, 50)), "s") for s, i in enumerate([1] * 20 + [None] * 20)], df.schema)
    assert [r.taken for r in mixing.mix_sources(repeats).collect()] == [50] * 40
    assert sorted(r.text for r in mixing.mixed_documents(repeats).collect()) == sorted(r.text for r in repeats.collect())


def test_base_scores_match_counts(docs):
    marked = docs.withColumn("held_out", F.col("doc_id") % 4 == 1)
    texts = {r.doc_id: (tokens(r.text) + [None], r.held_out) for r in marked.collect()}
    learned = [w for t, out in texts.values() if not out for w in t]
    count = {w: learned.count(w) for w in set(learned[:50]) | {None}}
    rows = {r.doc_id: r for r in backoff_lm.score_texts(marked).collect()}
    assert set(rows) == set(texts)
    empty = rows[0]
    assert (empty.n_tokens, empty.n_known, empty.train_tokens) == (1, 1, len(learned))
    assert empty.base_score == pytest.approx(np.log10((count[None] + 1) / (len(learned) + len(set(learned)) + 1)))
    assert all(np.isfinite(r.score) and r.score <= 0 for r in rows.values())


def test_mixture_meets_targets(docs):
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(r.size == len(tokens(t)) for r in rows for t in [docs.where(F.col("doc_id") == r.doc_id).first().text] if r.doc_id < 12)
    assert all(r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))


def test_packed_shards_hold_the_taken_words(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 50)
    packed = mixing.packed_mixture(docs).collect()
    slots = {}
    for r in packed:
        slots.setdefault((r.number, r.slot), []).append(r)
    assert all(len({r.shard for r in held}) == 1 and sum(r["last"] - r["first"] + 1 for r in held) <= mixing.BLOCK for held in slots.values())
    assert {r.shard for r in packed} == set(range(5))
    for doc in mixing.mix_sources(docs).collect():
        own = [r for r in packed if r.doc_id == doc.doc_id]
        times = np.zeros(doc.size, int)
        for r in own:
            times[r["first"]:r["last"] + 1] += 1
        assert times.sum() == doc.taken and doc.shards == sorted({r.shard for r in own})
        assert doc.size == 0 or times.max() <= mixing.MOST_PASSES


def test_permutation_reaches_every_number_and_turns_back(spark):
    df = spark.range(1000).select("id", mixing.permuted(F.col("id"), F.lit(1000), F.lit(7)).alias("p"))
    back = df.select("id", "p", mixing.permuted(F.col("p"), F.lit(1000), F.lit(7), backwards=True).alias("b")).collect()
    assert sorted(r.p for r in back) == list(range(1000)) and all(r.b == r.id for r in back) and any(r.p != r.id for r in back)


def test_url_rules_and_hosts(spark):
    urls = {1: "http://EXAMPLE.org/es/1?q", 2: "https://a.example.org/en/12#x", 3: "x://b.org/", 4: "http://notorg/de/", 5: "http://a.com/de/5",
            6: None, 7: "no scheme", 8: "http://a.com?x=/fr/", 9: "http://example.org/ES/1"}
    found = {r.page_id: r for r in url_templates.judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), URL_RULES).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in found.items()} == {
        1: ("example.org", "/es/1", "example.org/es/"), 2: ("a.example.org", "/en/12", "example.org/en/1"), 3: ("b.org", "/", "org/"),
        4: ("notorg", "/de/", None), 5: ("a.com", "/de/5", "com/de/"), 6: ("", "", None), 7: ("", "", None), 8: ("a.com", "", None),
        9: ("example.org", "/ES/1", "org/")}
    assert found[1].verdict == "block" and found[3].verdict == "allow" and all(r.verdict in ("allow", "block") for r in found.values())


def test_rare_paths_are_judged_apart_from_blocked_ones(spark):
    shares = {"en": 800, "fr": 120, "de": 40, "es": 40}
    urls = [f"http://{host}.com/{lang}/{i}" for host in ("all", "less") for lang, n in shares.items() for i in range(n) if (host, lang) != ("less", "fr")]
    urls += [f"http://deep.com/a/b/c/{name}/{i}" for name in ("good", "bad", "other") for i in range(30)]
    rules = URL_RULES | {"deep.com/a/b/c/bad/1": "block", "deep.com/a/b/c/good/1": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: r.verdict for r in url_templates.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    assert {u for u, v in found.items() if v == "block"} == {u for u in urls if "/de/" in u or "/bad/" in u}


def test_branches_without_labels_are_not_blocked_with_their_neighbour(spark):
    urls = [f"http://shop.com/de/?q={i}" for i in range(6)] + ["http://shop.com/", "http://shop.com/about", "http://shop.com/contact"]
    urls += [f"http://wiki.net/talk/{i}" for i in range(10, 40)] + [f"http://wiki.net/page/{i}" for i in range(10, 40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: (r.rule, r.verdict) for r in url_templates.judge_urls(pages, URL_RULES | {"wiki.net/talk/1": "block"}).collect()}
    assert {u for u, (_, verdict) in found.items() if verdict == "block"} == {u for u in urls if "/de/" in u or "/talk/" in u}
    assert found["http://wiki.net/talk/25"] == (None, "block")  # by its template, not by a rule


def test_stages_keep_columns_named_like_their_own(spark):
    names = ["score", "predicted", "row", "_id", "_text", "_copies", "a.b"]
    rows = [(i, " ".join(words(i, 40)), "aa", f"s{i % 2}", *(f"{n}{i}" for n in names)) for i in range(30)]
    df = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    model = toxicity.fit_toxicity([rows[0][1], rows[1][1] + " zyxwvut"] * 20, np.array([0, 1] * 20))
    stages = dict(corpus_pipeline.STAGES)
    results = [toxicity.without_toxic(df, model), *(stages[name](spark, df, "") for name in ("language", "near duplicates", "mixing"))]
    for result in results:
        assert result.columns == df.columns
        assert {tuple(r) for r in result.collect()} <= set(rows) and result.count() > 0


def test_one_id_on_many_rows_stays_a_bounded_sample(spark):
    rows = [(1, " ".join(words(i % 40, 20)), "aa") for i in range(300)] + [(i, " ".join(words(i, 20)), "bb") for i in range(2, 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language_id._labelled_texts(df, 25)
    assert sample.lang.value_counts().to_dict() == {"aa": 25, "bb": 6} and not sample.duplicated(["lang", "text"]).any()
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, None)], "doc_id long, toxic int")
    assert toxicity.train_toxicity(df, labels).weights.shape  # one text of id 1, toxic by one of its labels


def test_neighbour_search_stops_early_on_clustered_vectors():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(60, 32))
    rows = np.repeat(centres, 50, axis=0) + 0.1 * draw.normal(size=(3000, 32))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    points = unit @ draw.normal(size=(32, projected_neighbours.DIRECTIONS))
    leaves = projected_neighbours.kd_leaves(points)
    low, high = (np.array([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    runs = list(projected_neighbours.by_projected_distance(points[7], points, leaves, low, high))
    order = np.concatenate([part for part, _ in runs])
    away = ((points[order] - points[7]) ** 2).sum(axis=1)
    assert sorted(order) == list(range(3000)) and (np.diff(away) >= 0).all()
    compared, reach = 0, 2 - 2 * np.sort(unit @ unit[7])[-6]
    for part, following in runs:
        compared += len(part)
        if projected_neighbours.chi_square(following / reach) >= projected_neighbours.CONFIDENCE:
            break
    assert compared < 300
    asked = np.arange(0, 3000, 50)
    number, ids, _ = projected_neighbours.search_block(asked, rows[asked], np.arange(3000), rows, 5)
    hits = sum(len(set(np.argsort(-(unit @ unit[q]))[1:6]) & set(ids[number == n])) for n, q in enumerate(asked))
    assert hits >= 0.9 * 5 * len(asked)


def test_vector_searches_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.normal(size=8).round(2).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)} | {340: None, 341: [0.0] * 8, 342: [float("nan")] * 8, 343: [None] * 8}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").cache()
    asked = df.where("vec_id % 50 = 0")
    good = {i: np.array(v) for i, v in vectors.items() if i < 340}
    whole = {i: np.floor(64 * v).astype(int) for i, v in good.items()} | {341: np.zeros(8, int)}
    top = exact_top_k.top_inner_products(df, asked, k=20).collect()
    for q in range(0, 340, 50):
        expected = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        assert [(-r.score, r.vec_id) for r in sorted(top, key=lambda r: r["rank"]) if r.query_id == q] == expected
    near, hits = projected_neighbours.nearest_neighbours(df, asked, k=5).collect(), 0
    for q in range(0, 340, 50):
        cosine = {i: good[q] @ v / np.linalg.norm(good[q]) / np.linalg.norm(v) for i, v in good.items() if i != q}
        best = sorted(cosine, key=lambda i: (-round(cosine[i], 12), i))[:5]
        hits += len(set(best) & {r.vec_id for r in near if r.query_id == q})
    assert hits >= 0.9 * 35 and len(near) == 35


@needs_tokenizers
def test_byte_bpe_equals_the_library_and_decodes(docs):
    import tiktoken
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for row in byte_bpe.encode_documents(docs.withColumn("kept", F.col("text")), path).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(row.kept or "") and row.n_tokens == len(ids)
        tokens_ = {i: library.decode_single_token_bytes(i) for i in ids}
        assert "".join(byte_bpe.decode_stream(([i] for i in ids), tokens_)) == (row.kept or "")


@needs_tokenizers
def test_token_shards_hold_every_document(spark, docs):
    from tokenizers import Tokenizer
    path, folder = tokenizer_path("word_bpe_49k.json"), new_work_dir(spark, "shards")
    token_shards.write_token_shards(docs, folder, path, shard_characters=50_000)
    library, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in token_shards.read_token_shards(spark, folder).collect()}
    for row in docs.orderBy("doc_id").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert (found[row.doc_id].start, np.frombuffer(found[row.doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_hash_index_finds_its_keys_only():
    keys = np.arange(0, 3000, 3)
    payload = [np.full(i % 4, i, "<u2").tobytes() for i in range(len(keys))]
    shard = token_shards.Shard(b"".join(token_shards.shard_bytes(keys, np.arange(len(keys)) % 4, payload, 2)))
    assert all((shard.find(int(k)) == np.frombuffer(p, "<u2")).all() for k, p in zip(keys, payload))
    assert shard.find(1) is None and shard.find(-5) is None


def test_languages_are_told_apart(spark):
    def text(letters: str, seed: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(20))
    rows = [(i, text("abcde" if i % 2 else "defgé", i), "aa" if i % 2 else "bb") for i in range(80)]
    df = spark.createDataFrame(rows + [(90, None, None), (91, "12 34!", "aa"), (92, "", "bb")], "doc_id long, text string, lang string")
    model = language_id.train_languages(df.where("doc_id < 60"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(df, model).collect()}
    assert all(found[i][0] == ("aa" if i % 2 else "bb") for i in range(60, 80))
    assert all(found[i] == ("und", 0.0) for i in (90, 91, 92))


def test_only_known_languages_stay(spark):
    def text(letters: str, seed: int) -> str:
        draw = random.Random(seed)
        vocabulary = ["".join(draw.choice(letters) for _ in range(5)) for _ in range(40)] if seed < 0 else text_words[letters]
        return " ".join(draw.choice(vocabulary) for _ in range(60))
    text_words = {x: text(x, -1).split() for x in ("abcdefgh", "mnopqrsé")}
    rows = [(i, text("abcdefgh" if i % 2 else "mnopqrsé", i), "aa" if i % 2 else "bb") for i in range(80)]
    # made up for the test: random letters, a language without labels, and a clean text among signs and numbers
    odd = [(90, "".join(random.Random(1).choice("abcdefghmnopqrs ") for _ in range(300)), None), (91, "тридцать лет спустя " * 9, None),
           (92, "12 34!", "aa"), (93, None, None), (94, rows[1][1].replace(" ", "!! 17 ** "), None), (None, rows[2][1], None)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    stages = dict(corpus_pipeline.STAGES)
    assert {r.doc_id for r in stages["language"](spark, df, "").collect()} == {*range(80), 94, None}
    unlabelled = df.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in stages["language"](spark, unlabelled, "").collect()} == {*range(80), 90, 91, 94, None}


def test_toxicity_finds_insults_in_other_spellings(spark):
    clean = [" ".join(words(s, 30)) for s in range(400)]
    bad = [t + " zyxwvut " + t[:20] for t in clean[:60]]  # a made-up insult
    labels = np.array([0] * 340 + [1] * 60)
    model = toxicity.fit_toxicity(clean[60:] + bad, labels)
    tests = [(1, clean[0]), (2, clean[1] + " zyxwvut"), (3, clean[2] + " zyxwvuts."), (4, None), (5, "")]
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert found == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert backoff_lm.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0
    assert language_id.identify_languages(none, language_id.train_languages(none)).count() == 0
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert projected_neighbours.nearest_neighbours(vectors, vectors).count() == exact_top_k.top_inner_products(vectors, vectors).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)).count() == 0
