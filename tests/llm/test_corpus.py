"""Corpus operators against plain Python computations on small rows made up for the test."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightwatch.llm import exact_dedup, licenses, mixing, near_dedup, quality_model, quality_rules, sharding
from nightwatch.llm import toxicity, url_filter
from nightwatch.llm.components import connected_components
from nightwatch.llm.queries import MIXTURE

DOCS = "doc_id bigint, text string, lang string, source string, digest string, label string"
PROSE = " ".join(f"the word{i} of thing{i % 7}" for i in range(30))
#: Made-up texts with odd cases: null, empty, blank, equal, near equal, no spaces, non-ASCII, one very long.
TEXTS = [None, "", " \t\n", PROSE, PROSE.replace(" ", "  "), PROSE + " end", "x" * 3000, "Été à l'ÎLE 🙂 ▁ K", PROSE,
         "Released under the MIT License. mit license, GNU General  Public-License", "a b", "A B", PROSE * 200,
         "same line\nsame line\nother"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", f"src{i % 2}", "clash", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, PROSE, None, None, None, None), rows[3]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect() if row["doc_id"] is not None}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, empty):
    found = by_id(quality_rules.judge_quality(docs))
    for at, text in enumerate(TEXTS):
        words, m = words_of(text), found[at]["measures"]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)} if len(runs) < 2000 else None
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        assert (m["n_words"], m["word_chars"]) == (len(words), sum(map(len, words)))
        assert m["n_dup_lines"] == len(lines) - len(set(lines))
        if inside is not None:
            assert m["n_repeat_words"] == len(inside)
    assert found[3]["kept"] and not found[0]["kept"] and not found[12]["kept"]
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.keep_good_documents(empty).count() == 0


@pytest.mark.parametrize("support", [0.001, 0.2])
def test_exact_duplicates(docs, empty, support):
    rows = exact_dedup.find_exact_duplicates(docs, support=support).collect()
    assert len(rows) == docs.count()
    digest = {i: hashlib.sha256(re.sub(r"[ \t-\r]+", " ", t or "").encode()).hexdigest() for i, t in enumerate(TEXTS)}
    for row in rows:
        if row["doc_id"] is not None:
            assert row["text_sha256"] == digest[row["doc_id"]]
            assert row["keep_id"] == min(i for i, d in digest.items() if d == row["text_sha256"])
    assert sum(row["kept"] for row in rows) == len(set(digest.values()))
    left = exact_dedup.drop_exact_duplicates(docs, support=support)
    assert left.columns == docs.columns and left.count() == len(set(digest.values()))
    assert exact_dedup.find_exact_duplicates(empty).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_fingerprint_links_equal_brute_force(spark):
    draws = np.random.default_rng(3)
    base = draws.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [b ^ np.uint64((1 << int(i)) | (1 << int(j))) for b in base for i, j in draws.integers(0, 64, (6, 2))]
    prints = np.unique(np.concatenate([base, np.array(flips, dtype=np.uint64)]))
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint bigint")
    found = dict(connected_components(near_dedup.fingerprint_links(frame, 2, tile_rows=8)).collect())
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    reach = near.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    signed = prints.view(np.int64)
    for at, print_ in enumerate(signed):
        assert found.get(int(print_), int(print_)) == signed[reach[at]].min()


def test_near_duplicates(docs, empty):
    found = by_id(near_dedup.find_near_duplicates(docs))
    assert found[0]["fingerprint"] == "0" * 16 and found[2]["component_id"] == 0
    assert found[4]["component_id"] == 3 and found[11]["component_id"] == 10
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    assert near_dedup.find_near_duplicates(empty).count() == 0


def test_license_phrases(docs, empty):
    found = by_id(licenses.scan_licenses(docs))
    row = found[9]
    assert (row["n_base"], row["first_word"], row["last_word"]) == (3, 3, 7)
    assert row["base_labels"] == "gpl,mit" and row["score"] == 1.0
    assert found[7]["n_base"] == 0 and found[0]["n_words"] == 0 and licenses.scan_licenses(empty).count() == 0


def test_license_notice_with_changed_words(spark):
    words = licenses.NOTICES["mit-notice"][0].split()
    text = " ".join(["intro"] + words[:12] + ["truly"] + words[12:])
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert row["labels"] == "mit-notice" and row["n_base"] == 0 and 0.8 < row["score"] < 1


def test_url_rules_and_aliases(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "bad.com/")]
    link = '<head><link rel="canonical" href="https://bad.com/x"></head>'
    pages = [(1, "HTTP://A.Example.ORG/es/1?q#f", None), (2, "http://other.net/p", link), (3, "http://good.org/p", link),
             (4, None, None), (5, "no address", None), (6, "http://www.other.net/p.html#top", ""), (7, "http://x.org", "")]
    rows = {r["page_id"]: r for r in url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), rules).collect()}
    assert (rows[1]["host"], rows[1]["path"], rows[1]["rule"]) == ("a.example.org", "/es/1", "example.org/es/")
    assert rows[3]["verdict"] == "allow" and rows[3]["judged_by"] == "rule"
    # Page 3 is allowed by its own rule and shares the address, so its aliases are allowed too.
    assert rows[2]["verdict"] == rows[6]["verdict"] == "allow" and rows[2]["judged_by"] == "alias"
    assert rows[4]["host"] == rows[5]["path"] == "" and rows[7]["rule"] is None
    without = spark.createDataFrame([p for p in pages if p[0] != 3], "page_id bigint, url string, html string")
    rows = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(without, rules).collect()}
    assert rows[2] == rows[6] == "block" and rows[4] == "allow"


@pytest.mark.parametrize("total", [1, 2, 3, 7, 50, 1000])
def test_shuffle_is_a_permutation(spark, total):
    places = [r[0] for r in spark.range(total).select(sharding.shuffled_position(F.col("id"), total, 5)).collect()]
    assert sorted(places) == list(range(total))


def test_shards(docs, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    slots = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
        text = TEXTS[row["doc_id"]] if row["doc_id"] is not None else PROSE
        assert row["size"] == len((text or "").encode()) + 1 and row["text_crc32"] == zlib.crc32((text or "").encode())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_documents(empty).count() == 0


def test_mixture_meets_targets(spark, docs, empty):
    rows = [(i, "one two three", "en" if i % 3 else "fr", f"src{i % 4}") for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    targets = {"source": {"src0": 0.4}, "lang": {"en": 0.5, "fr": 0.5}, "topic": {}}
    mixed = mixing.mix_documents(frame, targets).toPandas()
    mass = mixed.n_tokens * mixed.probability
    assert abs(mass[mixed.source == "src0"].sum() / mass.sum() - 0.4) < 1e-4
    assert abs(mass[mixed.lang == "fr"].sum() / mass.sum() - 0.5) < 1e-4
    assert abs(mass.sum() / mixed.n_tokens.sum() - mixing.SIZE) < 1e-4 and mixed.probability.max() <= 1
    assert abs(mixed[mixed.sampled].lang.eq("fr").mean() - 0.5) < 0.05
    assert mixing.mix_documents(docs, targets).count() == docs.count() and mixing.mix_documents(empty, targets).count() == 0


MIX = "doc_id bigint, text string, lang string, source string"


def plain_raking(cells, targets, size):
    """Kept part of each cell by plain loops; ``cells`` maps (source, lang, topic) to tokens."""
    total, names = sum(cells.values()), list(targets)
    goals = []
    for at, name in enumerate(names):
        held = {c: sum(t for key, t in cells.items() if key[at] == c) for c in [*targets[name], "other"]}
        rest = 1 - sum(targets[name].values())
        own = held["other"] / total if rest < 1e-9 else rest
        shares = {**{c: x * (1 - own) / sum(targets[name].values()) for c, x in targets[name].items()}, "other": own}
        low, high = 0.0, 1e12
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(min(held[c], middle * shares[c]) for c in held) < size * total else (low, middle)
        goals.append({c: min(held[c], high * shares[c]) for c in held})
    kept = dict(cells)
    for _ in range(mixing.ROUNDS):
        for at, goal in enumerate(goals):
            now = {c: sum(t for key, t in kept.items() if key[at] == c) for c in goal}
            kept = {key: min(cells[key], t * goal[key[at]] / now[key[at]] if now[key[at]] else 0) for key, t in kept.items()}
    return {key: kept[key] / t for key, t in cells.items()}


def test_raking_equals_plain_loops(spark):
    targets = {"source": {"a": 0.2, "b": 0.3}, "lang": {"en": 0.6, "fr": 0.4}, "topic": {"tables": 0.1}}
    draw = np.random.default_rng(4)
    cells = {(s, lang, t): int(draw.integers(1, 1000)) for s in ("a", "b", "other") for lang in ("en", "fr", "other")
             for t in ("tables", "other") if draw.random() < 0.8}
    frame = spark.createDataFrame([(*key, t) for key, t in cells.items()], "source string, lang string, topic string, tokens bigint")
    for size in (0.2, 0.6, 1.0):
        expected = plain_raking(cells, targets, size)
        for row in mixing.rake(frame, targets, size).collect():
            assert abs(row["probability"] - expected[row["source"], row["lang"], row["topic"]]) < 1e-6


def test_documents_of_a_scarce_class_change_the_mixture_gradually(spark):
    counts = [0, 1, 20, 40, 48, 49, 50, 51, 52, 60, 100, 200, 300]
    targets, shares = {"source": {}, "lang": {"en": 0.9, "fr": 0.1}, "topic": {}}, []
    for french in counts:
        cells = [("other", "en", "other", 3 * (2000 - french)), ("other", "fr", "other", 3 * french)]
        kept = {r["lang"]: r["probability"] for r in mixing.rake(
            spark.createDataFrame(cells, "source string, lang string, topic string, tokens bigint"), targets).collect()}
        shares.append(kept["en"])
        assert french > 120 or kept["fr"] == 1
    assert all(abs(b - a) <= 0.01 * max(1, (m - n) / 10) for a, b, n, m in zip(shares, shares[1:], counts, counts[1:]))


def test_unnamed_languages_stay_in_the_mixture(spark):
    rows = [(i, "one two three", ("en", "fr", "zh", None)[i % 4], "src1") for i in range(2000)]
    frame = spark.createDataFrame(rows, MIX)
    mixed = mixing.mix_documents(frame, {"source": {}, "lang": {"en": 0.7, "fr": 0.3}, "topic": {}}).toPandas()
    mass = mixed.n_tokens * mixed.probability
    shares = mass.groupby(mixed.lang).sum() / mass.sum()
    assert abs(shares["other"] - 0.5) < 1e-4 and abs(shares["en"] - 0.35) < 1e-4
    assert sum(MIXTURE["lang"].values()) < 0.99


def test_toxicity_ignores_swapped_groups():
    def features(text):
        return np.array(sorted(frozenset().union(*map(toxicity.word_features, toxicity.text_words(text)))))

    # Made-up sentences: one group is mentioned only next to insults.
    texts = [(1, "those women are dreadful fools")] * 20 + [(0, "a calm day by the sea")] * 20
    rows = [(y, features(t), features(t.replace("women", "men"))) for y, t in texts]
    insulting = sorted(set(rows[0][1].tolist()) - set(rows[-1][1].tolist()))
    plain, fair = (toxicity.fit_toxicity(rows, insulting, penalty) for penalty in (0.0, 50.0))
    mention = toxicity.text_words("women by the sea")
    assert fair.score(mention) < plain.score(mention) and fair.score(toxicity.text_words("dreadful fools")) > 0.7


def test_features_that_tell_most_are_chosen(spark, monkeypatch):
    draw = np.random.default_rng(1)
    rows = [(int(draw.random() < 0.3), sorted({int(f) for f in draw.integers(0, 60, 12)})) for _ in range(200)]
    strength = {}
    for feature in range(60):
        toxic, clean = (sum(feature in own for label, own in rows if label == k) for k in (1, 0))
        n_toxic = sum(label for label, _ in rows)
        odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (len(rows) - n_toxic + 1))
        if toxic + clean >= toxicity.MIN_DOCUMENTS and odds > 0 < toxic:
            strength[feature] = odds * np.sqrt(toxic)
    monkeypatch.setattr(toxicity, "FEATURES", 10)
    found = toxicity.telling_features(spark.createDataFrame(rows, "label int, own array<bigint>"))
    assert found == sorted(sorted(strength, key=lambda f: (-strength[f], f))[:10]) and len(found) == 10


def test_factorisation_machine_sums_all_pairs():
    model = quality_model.FactorisationMachine(6, rank=3, seed=1)
    x = np.random.default_rng(2).random((4, 6))
    pairs = [sum(model.v[i] @ model.v[j] * row[i] * row[j] for i in range(6) for j in range(i + 1, 6)) for row in x]
    assert np.allclose(model.score(x), 1 / (1 + np.exp(-np.array(pairs))))


def test_classifiers_on_held_out_labels(spark, data_dir, docs, empty):
    stored, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    for label, train, score in (("toxic", toxicity.train_toxicity, toxicity.score_toxicity),
                                ("quality", quality_model.train_quality, quality_model.score_quality)):
        model = train(stored, labels.where(~held_out))
        scored = score(stored, model).join(labels.where(held_out), "doc_id").toPandas()
        assert ((scored.score >= 0.7) == (scored[label] == 1)).mean() > 0.95
        assert score(docs, model).where("score between 0 and 1").count() == docs.count() and score(empty, model).count() == 0


def test_other_languages_are_not_judged_by_stop_words(spark):
    # Made-up prose without any listed stop word.
    text = " ".join(f"zdanie{i} o{i} rzece{i % 9}" for i in range(20))
    frame = spark.createDataFrame([(i, text, lang) for i, lang in enumerate(("pl", "en", None))], "doc_id int, text string, lang string")
    assert [r["doc_id"] for r in quality_rules.keep_good_documents(frame, lang="lang").collect()] == [0]
    assert quality_rules.keep_good_documents(frame).count() == 0


def plain_scan(text):
    """License phrases and notices of a text, by comparing every run of words with every place of each template."""
    words = [w for w in re.split(licenses.SEPARATORS, (text or "").lower()) if w]
    places, labels, base, best = [], set(), set(), 0.0
    for phrase, label in licenses.PHRASES.items():
        own = phrase.split()
        found = [at for at in range(len(words)) if words[at:at + len(own)] == own]
        places += found
        if found:
            base.add(label)
            best = 1.0
    for label, notice in ((label, notice) for label, own in licenses.NOTICES.items() for notice in own):
        own, size = notice.split(), licenses.NOTICE_GRAM
        seen = {}
        for at in range(len(words) - size + 1):
            for start in range(len(own) - size + 1):
                if words[at:at + size] == own[start:start + size]:
                    seen.setdefault(at - start, set()).add(start)
        copy, last = set(), None
        for diagonal in [*sorted(seen), None]:
            if diagonal is None or (last is not None and diagonal - last > licenses.MAX_SHIFT):
                coverage = len(copy) / (len(own) - size + 1)
                if coverage >= licenses.MIN_COVERAGE:
                    labels.add(label)
                    best = max(best, coverage)
                copy = set()
            if diagonal is not None:
                copy, last = copy | seen[diagonal], diagonal
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels)), best


def test_licenses_equal_plain_scan(spark):
    draw = np.random.default_rng(6)
    templates, texts = [*licenses.PHRASES, *(notice for own in licenses.NOTICES.values() for notice in own)], [None, "", "MIT", "mit LICENSE " * 50]
    for _ in range(40):  # made-up texts: parts of templates with words left out and added
        parts = [[w for w in draw.choice(templates).split() if draw.random() < 0.95] for _ in range(3)]
        texts.append(" ".join(w for part in parts for w in [*part, "and"] if draw.random() < 0.98))
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = plain_scan(texts[row["doc_id"]])
        assert tuple(row)[1:7] == expected[:6] and abs(row["score"] - expected[6]) < 1e-9


@pytest.mark.parametrize("link", ["https://www.bad.com/x/", "//bad.com/x", "HTTP://bad.com/x.html"])
def test_links_of_any_form_pass_a_block_on(spark, link):
    pages = [(1, "http://other.net/a/p?q=1", f'<link rel="canonical" href="{link}">'), (2, "https://bad.com/x", ""),
             (3, "http://other.net/a/s", '<meta http-equiv="refresh" content="0; url=p?q=1">'),
             (4, "http://other.net/b/t", '<link rel=canonical href="../a/s">'), (5, "http://other.net/b/u", '<link rel=canonical href="#top">')]
    frame = spark.createDataFrame([(*p, "clash") for p in [*pages, pages[0]]], "page_id int, url string, html string, verdict string")
    rows = url_filter.judge_urls(frame, [("block", "bad.com/")]).collect()
    assert sorted((r["page_id"], r["verdict"]) for r in rows) == [
        (1, "block"), (1, "block"), (2, "block"), (3, "block"), (4, "block"), (5, "allow")]
    assert url_filter.judge_urls(frame.limit(0), [("block", "bad.com/")]).count() == 0
