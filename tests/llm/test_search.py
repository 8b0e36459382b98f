"""Decontamination, lexical search and clustering against plain Python over made-up rows and the stored odd table."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from nightwatch.llm import centroid_clustering, decontamination, hashed_words, lexical_search, queries

DOCS = "doc_id bigint, text string, n_words string, matches string, score string"
ITEMS = "item_id bigint, text string"


def words_of(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def made_up_tables(spark, seed, window):
    """Texts over a tiny vocabulary, so that passages repeat, overlap and stand next to each other."""
    draw = random.Random(seed)
    letters = ["A", "b", "c É", "d.", "É"][:draw.randint(2, 5)]

    def text(most):
        return draw.choice([None, "", " .!", *[" ".join(draw.choices(letters, k=draw.randint(1, most))) for _ in range(9)]])

    docs = [(i, text(60)) for i in range(25)] + [(None, "A b A b A b"), (3, "A A"), (3, "A A")]
    items = [(i, text(3 * window)) for i in range(6)] + [(0, "A b"), (0, "A b")]
    frame = spark.createDataFrame([(i, t, None, None, None) for i, t in docs], DOCS).repartition(2)
    return docs, items, frame, spark.createDataFrame(items, ITEMS)


def shared_words(text, items, window):
    """(words, words in shared passages, items found, longest passage of each) by comparing every pair of places."""
    words, hit, longest = words_of(text), set(), {}
    for name, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for at in range(len(words)):
            for start in range(len(own)):
                run = 0
                while at + run < len(words) and start + run < len(own) and words[at + run] == own[start + run]:
                    run += 1
                if size and run >= size:
                    hit |= set(range(at, at + run))
                    longest[name] = max(longest.get(name, 0), run)
    return len(words), len(hit), longest


@pytest.mark.parametrize("seed", range(4))
def test_contamination_equals_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", [1 << 26, 40][seed % 2])  # one pass, or several
    docs, items, frame, item_frame = made_up_tables(spark, seed, 4)
    expected = Counter((i, *shared_words(t, items, 4)[:2], str(sorted(shared_words(t, items, 4)[2].items()))) for i, t in docs)
    found = Counter()
    for row in decontamination.find_contamination(frame, item_frame, window=4).collect():
        longest = {}
        texts = [words_of(t) for i, t in docs if i == row["doc_id"]]
        for match in row["matches"]:
            longest[match["item_id"]] = max(longest.get(match["item_id"], 0), match["n_words"])
            passages = [own[match["first_word"]:match["first_word"] + match["n_words"]] for own in texts]
            assert any(words_of(t)[match["item_word"]:match["item_word"] + match["n_words"]] in passages
                       for i, t in items if i == match["item_id"])
        found[row["doc_id"], row["n_words"], row["n_hit"], str(sorted(longest.items()))] += 1
    assert found == expected
    clean = decontamination.drop_contaminated(frame, item_frame, window=4)
    assert clean.columns == frame.columns and clean.count() == sum(n for row, n in expected.items() if row[2] == 0)


def test_contamination_of_empty_tables(spark):
    _, _, docs, items = made_up_tables(spark, 1, 4)
    untouched = decontamination.find_contamination(docs, items.limit(0))
    assert untouched.where("n_hit = 0 and size(matches) = 0").count() == docs.count()
    assert decontamination.find_contamination(docs.limit(0), items).count() == 0


def plain_ranking(docs, items, top):
    counted = [(i, Counter(words_of(t))) for i, t in docs]
    found, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(word for _, c in counted for word in c)
    ranking = []
    for name, text in set(items):
        scored = []
        for at, counts in counted:
            length = 100 - 50 + 50 * sum(counts.values()) * found // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * found + 2) / (2 * holding[w] + 1)))
                        * (1000000000 * counts[w] // (1000 * counts[w] + 20 * length)) for w in set(words_of(text)) if counts[w])
            if score > 0:
                scored.append((-score, at is None, at or 0, at))
        ranking += [(name, rank, at, -score) for rank, (score, _, _, at) in enumerate(sorted(scored)[:top], 1)]
    return Counter(ranking)


@pytest.mark.parametrize("seed", range(4))
def test_ranking_equals_full_scoring(spark, monkeypatch, seed):
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)  # many rounds of reading
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", [1 << 22, 30][seed % 2])
    docs, items, frame, item_frame = made_up_tables(spark, seed, 4)
    found = lexical_search.rank_documents(frame, item_frame, top=5)
    assert Counter(map(tuple, found.collect())) == plain_ranking(docs, items, 5)


def test_reading_ends_early_and_ties_stay():
    far = 100_000
    common = (np.arange(far), np.concatenate([[900, 900, 900], np.ones(far - 3, dtype=np.int64)]))
    rare = (np.array([1, 2]), np.array([50, 50]))
    best, scores = lexical_search.best_documents([common, rare], far, 1)
    assert best.tolist() == [1, 2] and scores.tolist() == [950, 950]


def test_ranking_of_empty_tables(spark):
    _, _, docs, items = made_up_tables(spark, 1, 4)
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0


def test_stored_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert Counter(map(tuple, queries.benchmark_search(spark, folder).collect())) == plain_ranking(docs, items, 50)
    windows = {}
    for name, text in items:
        own = words_of(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(name)
    expected = Counter()
    for doc_id, text in docs:
        words, hit, names = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at:at + size])):
                    hit |= set(range(at, at + size))
                    names |= found
        digest = hashlib.sha256(",".join(sorted(map(str, names))).encode()).hexdigest()
        expected[doc_id, len(words), len(hit), len(names), digest, bool(hit)] += 1
    assert Counter(map(tuple, queries.benchmark_contamination(spark, folder).collect())) == expected


def plain_clusters(vectors, count, rounds, size, seed):
    """(vec_id, cluster, squared distance) by measuring every distance in every round, in Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == size and all(x is not None and abs(x) < 2 ** 17 for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:count]]

    def apart(v, c):
        return sum((a - b) ** 2 for a, b in zip(v, c))

    def assigned():
        return [min(range(len(centroids)), key=lambda j: (apart(v, centroids[j]), j)) for _, v in kept]

    for _ in range(rounds):
        own = assigned()
        for j in range(len(centroids)):
            if members := [v for (_, v), a in zip(kept, own) if a == j]:
                centroids[j] = [sum(c) // len(members) for c in zip(*members)]
    return Counter((i, a, apart(v, centroids[a])) for (i, v), a in zip(kept, assigned())), centroids


VECTORS = "vec_id bigint, embedding array<float>, cluster string, known int"


@pytest.mark.parametrize("count", [3, 8])
def test_clusters_equal_brute_force(spark, count):
    draw = np.random.default_rng(count)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 3) / 1024]) for i in range(60)]  # many ties and repeated vectors
    rows += [(100 + i, [float(np.float32(x)) for x in draw.normal(i % 4, 0.3, 3)]) for i in range(150)]
    rows += [(900, None), (901, []), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 2.0]), (904, [1.0, float("inf"), 2.0]),
             (905, [1.0, 2.0]), (906, [3e38, 0.0, 0.0]), (None, [9.0, 9.0, 9.0]), (7, rows[7][1])]
    frame = spark.createDataFrame([(*r, None, None) for r in rows], VECTORS).repartition(3)
    placed, centroids = centroid_clustering.cluster_vectors(frame, count, 6, 3, "3")
    expected, last = plain_clusters(rows, count, 6, 3, "3")
    assert Counter(map(tuple, placed.collect())) == expected and centroids.tolist() == last


def test_bounds_spare_distances():
    draw = np.random.default_rng(1)
    vectors = np.concatenate([draw.integers(0, 50, (500, 4)) + 10_000 * k for k in range(4)])
    history = np.array([[[10_000 * k + 10 * r] * 4 for k in range(4)] for r in range(3)])
    cluster, known, measured = np.full(2000, -1), np.zeros((2000, 4)), np.zeros((2000, 4), dtype=np.int8)
    counts = []
    for now in range(1, 4):
        cluster, known, measured, count = centroid_clustering.nearest(vectors, history[:now], cluster, known, measured)
        counts.append(count)
    assert counts == [8000, 0, 0] and (cluster == np.repeat(np.arange(4), 500)).all()


def test_few_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], None, None)], VECTORS)
    placed, centroids = centroid_clustering.cluster_vectors(frame, 8, 3, 2)
    assert [tuple(r) for r in placed.collect()] == [(1, 0, 0)] and centroids.tolist() == [[1024, 2048]]
    placed, centroids = centroid_clustering.cluster_vectors(frame.limit(0), 8, 3, 2)
    assert centroid_clustering.with_inertia(placed, centroids).count() == 0


def test_embedding_clusters_query(spark, data_dir):
    rows = queries.embedding_clusters(spark, f"{data_dir}/odd").collect()
    stored = [tuple(r) for r in spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected, centroids = plain_clusters(stored, 8, 10, 64, "3")
    assert Counter((r["vec_id"], r["cluster"], r["distance"]) for r in rows) == expected
    for row in rows:
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()
        assert row["cluster_inertia"] == sum(r["distance"] for r in rows if r["cluster"] == row["cluster"])
        assert row["inertia"] == sum(r["distance"] for r in rows)


def test_words_of_any_length_are_hashed_alike(monkeypatch):
    import pyarrow as pa

    texts = [None, "x" * 5000, "ÀB ab,AB", "", "ab", "x" * 5000 + "y é"]
    whole = hashed_words.hash_words(pa.array(texts))
    monkeypatch.setattr(hashed_words, "_BLOCK", 2)
    parts = hashed_words.hash_words(pa.array([None, *texts]).slice(1))
    assert (whole[0] == parts[0]).all() and whole[1].tolist() == parts[1].tolist() == [len(words_of(t)) for t in texts]
    assert len(set(whole[0].tolist())) == len({w for t in texts for w in words_of(t)})
