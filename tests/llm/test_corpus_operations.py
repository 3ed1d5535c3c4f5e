"""The corpus operations on small tables made up for the tests, against plain computations."""

import hashlib
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortwise.llm import (
    embedding_links, host_rules, language_id, language_model, mixing, piece_encoding, secret_scan, sharding, shingle_join, substring_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    words = ["tree", "River", "stone", "cloud", "Haus", "Berg", "für", "mond", "x1", "é", "green", "light", "path", "snow", "open", "wide"]
    made = [" ".join(random.choice(words, random.integers(14, 90))) for _ in range(40)]
    made += [made[0], made[0] + " end", made[1].replace("tree", "Tree"), made[2][:len(made[2]) // 2] + " " + made[3], "a b", "", " \n ", None]
    return [(i, text, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], 0) for i, text in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text):
    return WORD.findall(text or "")


def kept_by_plain_search(rows):
    first, expected = {}, {}
    for key, text, *_ in rows:
        words, gone = words_of(text), set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), key) < key:
                gone.update(range(at, at + 13))
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        expected[key] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return expected


def test_substrings_removed_as_by_plain_search(docs, rows):
    expected = kept_by_plain_search(rows)
    found = {r[0]: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == expected
    assert sum(gone for _, gone, _ in expected.values()) > 13


def test_widespread_passage_needs_no_large_shard(spark, monkeypatch):
    search = substring_dedup._search_shard

    def search_few(pieces, *others):
        assert len(pieces) <= 100
        return search(pieces, *others)

    monkeypatch.setattr(substring_dedup, "_search_shard", search_few)
    monkeypatch.setattr(substring_dedup, "SHARD_PIECES", 20)
    passage = " ".join(f"shared{k}" for k in range(16))
    rows = [(i, " ".join(f"a{i}_{k}" for k in range(9)) + f" {passage} " + " ".join(f"b{i // 2}_{k}" for k in range(9))) for i in range(300)]
    found = {r[0]: tuple(r)[1:] for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == kept_by_plain_search(rows)


def test_near_copies_linked_as_by_plain_comparison(docs, rows):
    sets = {}
    for key, text, *_ in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[at:at + 4]) for at in range(len(words) - 3)} or ({tuple(words)} if words else set())
    component = {key: key for key in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    found = {r[0]: tuple(r)[1:] for r in shingle_join.join_alike(docs, size=4, percent=85).collect()}
    assert found == {key: (len(sets[key]), component[key]) for key in sets}
    assert len(set(component.values())) < len(component)


def test_texts_measured_natively(docs, rows):
    found = {r["doc_id"]: r for r in host_rules.apply_host_rules(docs).collect()}
    assert len(found) == len(rows)
    for key, text, *_ in rows:
        words = words_of(text)
        windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
        covered = {at + k for at, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        assert (found[key]["n_words"], found[key]["n_repeat_words"]) == (len(words), len(covered))
        assert found[key]["word_chars"] == sum(map(len, words))


def test_mix_meets_its_targets(docs, rows):
    plan = mixing.plan_mix(docs, ["doc_id", "source"]).collect()
    assert len(plan) == len(rows)
    for source in ("a", "b", None):
        own = [r for r in plan if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] + r["part_words"] for r in own) - own[0]["target"]) <= 1
    assert mixing.source_targets({"a": 10, "b": 100, None: 0}) == {"a": 30.0, "b": 80.0, None: 0.0}
    assert sorted(plan) == sorted(mixing.plan_mix(docs, ["doc_id", "source"]).collect())
    assert mixing.mix_documents(docs).columns == docs.columns


def test_shards_fit_and_repeated_keys_are_parted(spark):
    docs = spark.createDataFrame([(1, "x" * 10)] * 60 + [(i, "y" * 10) for i in range(60)] + [(500, "z" * 200), (None, None)], "doc_id long, text string")
    found = sharding.assign_shards(docs, shard_bytes=100).toPandas()
    sizes = found.groupby("shard")["bytes"].agg(["sum", "size"])
    assert len(found) == 122 and ((sizes["sum"] <= 100) | (sizes["size"] == 1)).all()


def test_embeddings_linked_as_by_all_cosines(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((30, 16))
    rows = [(i, [float(x) for x in centres[min(i // 7, 29)] + 0.1 * random.standard_normal(16)]) for i in range(600)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0]), (1004, [None] * 16)]
    found = {r[0]: tuple(r)[1:] for r in embedding_links.link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert sum(found[i][0] for i in range(600)) >= 0.9 * links.sum() and all(found[i][0] <= links[i] for i in range(600))
    assert all(found[key] == (0, key, True) for key, _ in odd)


@pytest.mark.parametrize("cosine, size", [(0.93, 4000), (0.905, 3000), (0.99, 2500), (0.93, 300)])
def test_links_within_large_groups_are_found(spark, cosine, size):
    random = np.random.default_rng(2)
    parts = random.standard_normal((size + 2000, 48))
    parts /= np.linalg.norm(parts, axis=1, keepdims=True)
    centre = parts[-1]
    # Vectors at this cosine from each other, around a common centre, among unrelated ones.
    parts[:size] = np.sqrt(cosine) * centre + np.sqrt(1 - cosine) * parts[:size]
    parts /= np.linalg.norm(parts, axis=1, keepdims=True)
    links = (parts @ parts.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v) for i, v in enumerate(parts.tolist())], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in embedding_links.link_embeddings(table).collect()}
    counts = np.array([found[i]["n_links"] for i in range(len(parts))])
    assert (counts <= links).all() and counts.sum() >= 0.98 * links.sum()
    assert {found[i]["component_id"] for i in np.flatnonzero(links[:size])} == {int(np.flatnonzero(links)[0])}


def test_languages_told_apart(spark):
    known = [("the river and the stone that the light", "en"), ("der Berg und das Haus für die Nacht", "de")] * 20
    prototypes = language_id.train_prototypes(spark.createDataFrame(known, "text string, lang string"))
    asked = spark.createDataFrame([("that stone and the river",), ("und der Berg",), ("123 !",), (None,), ("",)], "text string")
    found = asked.select(language_id.identify_language(F.col("text"), prototypes).alias("f")).select("f.*").collect()
    assert [r["lang_pred"] for r in found] == ["en", "de", "und", "und", "und"]
    assert language_id.train_prototypes(spark.createDataFrame([], "text string, lang string")) == {}


def test_secrets_found_and_masked(spark):
    # Made-up credentials.
    secret = "f33e61083db5dbdf4bd2369d2f80176e57f7fda2"
    texts = [f"some words é before token = \"{secret}\" and some words that come after it in the text"] * 30 + ["token: short and AKIA123", None, ""]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    field = secret_scan.train_random_field(docs)
    found = docs.withColumn("f", secret_scan.find_secrets(F.col("text"), field)).withColumn("masked", secret_scan.redact("text", "f.spans")).orderBy("doc_id").collect()
    start = texts[0].index("token")
    assert found[0]["f"]["spans"].startswith(f"assign:{start}:{start + 9 + len(secret)},hex:")
    assert secret not in found[0]["masked"]
    assert [r["f"]["spans"] for r in found[-3:]] == ["", "", ""] and found[-2]["masked"] is None

    changed = corpus_pipeline.mask_secrets(spark, docs.withColumn("n_chars", F.length("text")), "")
    assert changed._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in changed.orderBy("doc_id").collect()] == [
        (r["doc_id"], r["masked"], None if r["masked"] is None else len(r["masked"])) for r in found]


def test_best_tags_equal_those_of_every_path():
    random = np.random.default_rng(2)
    pairs = random.standard_normal((3, 3))
    pairs[0, 2] = -np.inf
    scores = random.standard_normal((5, 3)) * 2
    paths = np.stack(np.meshgrid(*[range(3)] * 5, indexing="ij"), -1).reshape(-1, 5)
    worth = [pairs[0, p[0]] + pairs[p[-1], 0] + scores[range(5), p].sum() + pairs[p[:-1], p[1:]].sum() for p in paths]
    assert (secret_scan.best_tags(scores, pairs, np.array([0, 5])) == paths[int(np.argmax(worth))]).all()


def test_unigram_best_path():
    pieces = {"a": (1, -3.0), "b": (2, -3.0), "ab": (3, -4.0), "ba": (4, -1.0), "▁": (5, -1.0)}
    vocabulary = piece_encoding.Vocabulary(pieces, None, [b""] * 6, True)
    assert vocabulary.codes(" abab") == [5, 1, 4, 2]
    assert vocabulary.codes("ac") == [1, 0]


def test_long_and_short_words_are_merged_alike(monkeypatch):
    texts = [chr(code) for code in (*range(97, 100), 0x2581)] + ["ab", "bc", "ca", "aa", "abc", "aab", "▁a", "▁ab", "caab"]
    # Equal scores, so that the leftmost of several merges is taken.
    vocabulary = piece_encoding.Vocabulary({text: (code, -float(code // 2)) for code, text in enumerate(texts)}, None, [b""] * len(texts), False)
    words = ["".join(letters) for size in range(7) for letters in product("abc", repeat=size)] + [" abcab", "xaby", "aaaa"]
    short = [vocabulary.codes(word) for word in words]
    monkeypatch.setattr(piece_encoding, "LONG_WORD", -1)
    assert [vocabulary.codes(word) for word in words] == short


def test_chances_sum_to_one(spark, docs):
    grams = language_model.count_grams(docs.where("text IS NOT NULL"))
    # Histories that the text has, and one that it hasn't.
    histories = [int.from_bytes(part.encode("utf-16-be")) for part in ("   ", "tre", "für", "a b", "жжж")]
    asked = spark.range(1 << 16).select(F.explode(F.array(*[F.lit(h << 16) + F.col("id") for h in histories])).alias("gram"))
    sums = language_model.smooth(grams, asked).groupBy(F.shiftrightunsigned("gram", 16)).agg(F.sum("chance").alias("sum"), F.count("*").alias("n")).collect()
    assert [r["n"] for r in sums] == [1 << 16] * len(histories)
    assert np.allclose([r["sum"] for r in sums], 1, atol=1e-4)


def plain_perplexity(trusted, text):
    """Interpolated modified Kneser-Ney over four characters, by dictionaries."""
    counts = {4: Counter(("   " + t)[i:i + 4] for t in trusted for i in range(len(t)))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    discounts = {}
    for order, own in counts.items():
        n = [sum(count == k for count in own.values()) or 1 for k in range(1, 5)]
        share = n[0] / (n[0] + 2 * n[1])
        discounts[order] = [min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]

    def chance(gram):
        if not gram:
            return 2.0**-16
        same = {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not same:
            return chance(gram[1:])
        off = {g: discounts[len(gram)][min(n, 3) - 1] for g, n in same.items()}
        return (same.get(gram, 0) - off.get(gram, 0) + sum(off.values()) * chance(gram[1:])) / sum(same.values())

    return np.exp(-np.mean([np.log(chance(("   " + text)[i:i + 4])) for i in range(len(text))]))


def test_perplexity_as_by_plain_counts(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1500)
    trusted = [text for key, text, *_ in rows if key < 12]
    wide = docs.select("*", F.col("doc_id").alias("block"), F.lit("x").alias("gram"))
    scored = language_model.perplexity(wide, language_model.count_grams(docs.where("doc_id < 12")))
    found = {r["doc_id"]: r for r in scored.collect()}
    assert len(found) == len(rows) and all(r["block"] == key and r["gram"] == "x" for key, r in found.items())
    for key, text, *_ in rows:
        assert found[key]["perplexity"] == (pytest.approx(plain_perplexity(trusted, text), rel=1e-9) if text else None)


def test_trusted_texts_are_counted_where_they_are_stored(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    blocks = language_model._packed(docs.select("doc_id", "text"), "text", "doc_id")
    trusted = docs.where("doc_id < 30")
    grams = language_model._grams_of(blocks, trusted.select("doc_id"), "doc_id", "text")
    assert sorted(grams.collect()) == sorted(language_model.count_grams(trusted).collect())
    assert "FlatMapCoGroups" not in grams._jdf.queryExecution().executedPlan().toString()


def test_texts_are_scored_where_they_are_stored(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = language_model.perplexity(docs, language_model.count_grams(docs))
        plan = scored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The packed texts are the first input of the scoring; only n-grams and their chances are shuffled.
    texts = plan[plan.index("FlatMapCoGroups"):plan.index("content#", plan.index("FileScan"))]
    assert "Exchange" not in texts and "Exchange hashpartitioning(asker" in plan
    assert not [table for table in spark.catalog.listTables() if table.name.startswith("table_")]


def test_perplexity_of_an_empty_table(spark, docs):
    assert language_model.classify_quality(docs.limit(0), docs.select("doc_id")).count() == 0


@pytest.mark.parametrize("words", ["река камень облако дерево свет тропа", "ποταμός πέτρα σύννεφο δέντρο φως", "河流 石头 云彩 树木 光明 小路"])
def test_perplexity_tells_texts_apart_in_every_script(spark, monkeypatch, words):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(words.split(), 30)) for _ in range(40)]
    # Made up for the test: the same letters in random order within the same word lengths.
    letters = iter(random.permutation([c for c in texts[0] if c != " "]))
    texts += ["".join(c if c == " " else next(letters) for c in texts[0]), "", None]
    docs = spark.createDataFrame([(i, text, "xx") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_model.classify_quality(docs, docs.where("doc_id < 30").select("doc_id")).collect()}
    assert [found[i]["kept"] for i in range(30, 43)] == [True] * 10 + [False] * 3
    assert found[40]["perplexity"] > 2 * found[0]["perplexity"] and found[41]["perplexity"] is None


def test_rare_words_and_unknown_scripts_stay_unlabelled(spark):
    known = [("the river and the stone that the light", "en"), ("der Berg und das Haus für die Nacht", "de")] * 20
    rare = ["Qwixl", "Zyzzyva", "Ogopogo", "Jukkasjärvi", "Kyrgyz", "Pfffx", "река и камень", "облако над горой", "河流石头云彩"]
    texts = known + [(text, None) for text in [*rare, "that stone and the river", "123 !"]]
    docs = spark.createDataFrame([(i, text, lang, "a", len(text)) for i, (text, lang) in enumerate(texts)], SCHEMA)
    found = {r["text"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found == dict(known) | dict.fromkeys(rare) | {"that stone and the river": "en"}


def test_stages_keep_columns_of_any_name(spark, docs):
    names = ["row", "found", "spans", "masked", "_row", "_key", "_taken", "_copies", "_spans", "host_kept"]
    wide = docs.select("*", *[F.concat(F.lit(f"{name} "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, wide, "")
        assert result.columns == wide.columns
        assert all(row[name] == f"{name} {row['doc_id']}" for row in result.collect() for name in names)


def test_stages_take_odd_and_empty_tables(spark, docs):
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, "").columns == docs.columns
            stage(spark, table, "").count()


def test_one_id_may_have_several_texts_of_one_length(spark):
    # Both texts of document 5 have as many n-grams; each has a near copy of its own.
    one, two = (" ".join(f"{letter}{k}" for k in range(60)) for letter in "ab")
    rows = [(5, one), (5, two), (7, f"{one} end"), (8, f"{two} end"), (9, " ".join(f"c{k}" for k in range(60)))]
    found = {r[0]: r["component_id"] for r in shingle_join.join_alike(spark.createDataFrame(rows, "doc_id long, text string"), size=4, percent=85).collect()}
    assert found == {5: 5, 7: 5, 8: 5, 9: 9}


def test_near_copies_found_over_many_slices(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(shingle_join, "SLICE_BYTES", 500)
    test_near_copies_linked_as_by_plain_comparison(docs, rows)
