"""Operators over whole corpora, against brute force on small made-up tables."""

import numpy as np

from strata.llm import fingerprints, mixture, near_duplicates, topk, toxicity
from strata.llm.components import connected_components


def test_components_of_chains_stars_and_self_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def brute_components(values: dict, linked) -> dict:
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if label[b] < label[a] and linked(values[a], values[b]):
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_match_a_search_over_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(12)]
    for text in texts[:8]:
        parts = text.split()
        for k in range(6):
            parts = [*parts]
            parts[int(rng.integers(60))] = f"new{k}"
            texts.append(" ".join(parts))
    texts += [None, "", " \t", "one", "one", "one two"]
    rows = [(i * 3, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component string")
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    prints = {i * 3: near_duplicates.simhash(t) % 2**64 for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == brute_components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_targets_are_shared_by_weight_below_the_cap():
    assert mixture.capped_targets({"a": 100, "b": 100, "c": 0}, {"a": 5, "b": 2, "c": 1}) == {"a": 1000 / 7, "b": 400 / 7, "c": 0.0}
    targets = mixture.capped_targets({"a": 10, "b": 300, "c": 90}, {"a": 5, "b": 1, "c": 1})
    assert targets == {"a": 30.0, "b": 185.0, "c": 185.0}


def test_words_are_routed_through_overlaps_without_needless_repeats():
    routed = mixture.route_words({("a",): 10, ("a", "b"): 100, ("b",): 10}, {"a": 60.0, "b": 60.0})
    assert sum(routed.values()) == 120 and routed == {("a",): 10, ("a", "b"): 100, ("b",): 10}
    routed = mixture.route_words({("a",): 10, ("b",): 100}, {"a": 30.0, "b": 80.0})
    assert routed == {("a",): 30, ("b",): 80}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(0, 200)), ["a", "b", None][i % 3]) for i in range(600)]
    sized = spark.createDataFrame(rows, "doc_id long, size long, source string").selectExpr("doc_id", "size", "array(source) as sources")
    weights = {"a": 5, "b": 2, None: 1}
    mix, targets = mixture.mix_sources(sized, weights, "doc_id", "size", "sources")
    first = {r["doc_id"]: r["uses"] for r in mix.collect()}
    again, _ = mixture.mix_sources(sized.repartition(7), weights, "doc_id", "size", "sources")
    assert first == {r["doc_id"]: r["uses"] for r in again.collect()} and len(first) == len(rows)
    for source, target in targets.items():
        assert abs(sum(first[i] * n for i, n, s in rows if s == source) - target) <= 2
    assert max(first.values()) <= mixture.MAX_REPEATS


def test_toxic_words_are_learned_and_labels_need_both_classes(spark):
    rng = np.random.default_rng(7)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(400):  # made up: "blorg" and "snark" stand for insults
        words = [*rng.choice(plain, 40), *(["blorg", "snark"] if i % 4 == 0 else [])]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.filter("doc_id < 300"))
    scores = dict(toxicity.score_toxicity(labelled, model).select("doc_id", "score").collect())
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 300)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "Blorg!")], "doc_id long, text string")
    found = dict(toxicity.score_toxicity(odd, model).collect())
    assert found[1] == found[2] == 0 and 0.5 <= found[3] < 1
    assert toxicity.fit_toxicity(labelled.filter("toxic = 0")) is None
    assert set(dict(toxicity.score_toxicity(odd, None).collect()).values()) == {0.0}


def test_top_matches_are_exact_with_ties(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 300)
    rng = np.random.default_rng(9)
    vectors = rng.integers(-3, 4, (1000, 5)).astype(float)
    vectors[::3] = vectors[0]  # a third of all rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {}
    for r in topk.top_matches(df, df.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 1000, 50):
        scores = vectors @ vectors[q]
        want = [(int(i), int(scores[i])) for i in np.lexsort((np.arange(1000), -scores)) if i != q][:20]
        assert found[q] == want


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [0.5, 0.5]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 0.0]), (6, [-0.01, 0.0])]
    found = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"]: r["vector"] for r in found} == {1: [32.0, 32.0], 6: [-1.0, 0.0]}


def test_fingerprint_search_finds_all_within_the_radius(spark):
    rng = np.random.default_rng(11)
    values = [int(v) for v in rng.integers(-(2**63), 2**63 - 1, 150)]
    values += [v ^ (1 << int(a)) ^ (1 << int(b)) for v in values[:60] for a, b in rng.integers(0, 63, (2, 2))]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = set(map(tuple, fingerprints.within_radius(table.limit(80), table).collect()))
    asked = {r[0] for r in table.limit(80).collect()}
    assert found == {(a, b) for a in asked for b in values if ((a ^ b) % 2**64).bit_count() <= 3}


def test_fingerprints_of_odd_and_equal_texts(spark):
    rows = [(1, "some words here"), (2, "some words here"), (3, None), (4, ""), (5, "entirely different content")]
    found = dict(fingerprints.text_fingerprints(spark.createDataFrame(rows, "id long, text string"), ["id"], "text").collect())
    assert found[1] == found[2] != found[5] and found[3] == found[4] == 0
