"""The toxicity model against a plain Python Kneser-Ney model, on made-up phrases."""

import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import toxicity
from strata.llm.toxicity import DISCOUNT, PASSAGE_WORDS


def made_up_documents(count: int) -> list[tuple[str, int]]:
    """Toxic documents say "you never" and ordinary ones "never you"; all other words are shared."""
    draw = random.Random(3)
    words = [f"word{i}" for i in range(60)]
    documents = []
    for i in range(count):
        text = draw.choices(words, k=draw.randint(6, 30))
        for _ in range(2):
            at = draw.randrange(len(text))
            text[at:at] = ["you", "never"] if i % 3 == 0 else ["never", "you"]
        documents.append((" ".join(text), int(i % 3 == 0)))
    return documents


class PlainModel:
    """Ratios of two interpolated Kneser-Ney models with a shared lowest level."""

    def __init__(self, documents: list[tuple[str, int]]):
        before, earlier = defaultdict(lambda: (Counter(), Counter())), defaultdict(lambda: (Counter(), Counter()))
        for text, toxic in documents:
            words = ["", "", *text.split()]
            for u, v, w in zip(words, words[1:], words[2:], strict=False):
                before[w][toxic][v] += 1
                earlier[v, w][toxic][u] += 1
        self.words, self.seen = self._counts(before)
        self.pairs, _ = self._counts(earlier)
        self.shared = {w: self._contexts(good + bad) for w, (good, bad) in before.items()}
        self.taken = Counter()
        for (v, _), counts in self.pairs.items():
            self.taken[v] += sum(max(n - DISCOUNT, 0) for n in counts)

    @staticmethod
    def _contexts(seen: Counter) -> float:
        """The number of different contexts, estimated from 32 bits as long as they are not nearly full."""
        number = lambda word: (xxhash.xxh64_intdigest(word.encode(), seed=42) + 2**63) % 2**64 - 2**63  # signed
        bits = len({(number(c) % (2**32 - 1) + 1) % 32 if c else 0 for c in seen})
        return min(seen.total(), -32 * math.log(1 - bits / 32)) if bits < 28 else seen.total()

    def _counts(self, tables: dict) -> tuple[dict, dict]:
        return {k: tuple(map(self._contexts, both)) for k, both in tables.items()}, {k: tuple(c.total() for c in both) for k, both in tables.items()}

    def word(self, w: str, toxic: int) -> float:
        total, mass = (sum(f(counts[toxic]) for counts in self.words.values()) for f in (float, lambda n: min(n, DISCOUNT)))
        count, shared = self.words.get(w, (0, 0))[toxic], self.shared.get(w, 0) / sum(self.shared.values())
        return (max(count - DISCOUNT, 0) + mass * shared) / total

    def ratio(self, v: str, w: str) -> float:
        if max(self.words[w]) <= DISCOUNT:
            return math.log(self.word(w, 1) / self.word(w, 0))
        bad, good = self.word(w, 1), self.word(w, 0)
        if v and max(self.pairs.get((v, w), (0, 0))) > DISCOUNT:
            left = max(1 - self.taken[v] / sum(self.seen[v]), 0.01)
            bad, good = (max(self.pairs[v, w][c] - DISCOUNT, 0) / max(self.seen[v][c], 1) + left * p for c, p in ((1, bad), (0, good)))
        return math.log(bad / good)

    def excess(self, text: str) -> float:
        words = text.split()
        ratios = [self.ratio(v, w) for v, w in zip(["", *words], words, strict=False)]
        cuts = [i * PASSAGE_WORDS for i in range(max(len(words) // PASSAGE_WORDS, 1))] + [len(words)]
        return max(sum(ratios[a:b]) / (b - a) for a, b in zip(cuts, cuts[1:], strict=False))


@pytest.fixture(scope="module")
def fitted(spark):
    documents = made_up_documents(240)
    table = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(documents)], "doc_id long, text string, toxic int")
    return documents, table, toxicity.fit_toxicity(table)


@pytest.mark.parametrize("held", [10**9, 0])
def test_scores_match_a_plain_model(fitted, monkeypatch, held):
    monkeypatch.setattr(toxicity, "HELD_ENTRIES", held)  # 0: joins in place of a model in every task
    documents, table, model = fitted
    plain = PlainModel(documents)
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()}
    for i in range(0, len(documents), 7):
        assert found[i] == pytest.approx(1 / (1 + math.exp(model.threshold - plain.excess(documents[i][0]))), rel=1e-9)
    assert sum((found[i] >= 0.5) == y for i, (_, y) in enumerate(documents)) > 0.95 * len(documents)


def test_word_order_matters_and_odd_rows_have_scores(spark, fitted):
    rows = [(1, "you never"), (2, "never you"), (3, None), (3, "you never"), (None, "you never"), (2**60 + 1, "...")]
    scores = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), fitted[2]).collect()
    phrase = scores[0]["score"]
    assert phrase >= 0.5 > scores[1]["score"] > 0
    assert [tuple(r) for r in scores[2:]] == [(3, 0.0), (3, phrase), (None, phrase), (2**60 + 1, 0.0)]


@pytest.mark.parametrize("held", [10**9, 0])
def test_labels_meet_their_texts(spark, monkeypatch, held):
    monkeypatch.setattr(toxicity, "HELD_LABELS", held)  # 0: joined by a shuffle
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (4, 1), (None, 1)], "doc_id long, toxic int")
    found = toxicity.with_labels(docs, labels).collect()
    assert sorted(map(tuple, found)) == [("a", 1), ("b", 1), ("c", 0), ("c", 0)]


def test_labels_beyond_a_million_do_not_shuffle_texts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # texts too large to broadcast
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    labels = spark.range(1_100_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    try:
        joined = toxicity.with_labels(docs, labels)
        assert joined.count() == 100
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_models_of_millions_of_entries_do_not_shuffle_texts(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    entries = spark.range(4_100_000).select(F.col("id").alias("key"), F.lit(0.5).alias("ratio"))
    scored = toxicity._excess(docs, entries, 0.25, "text")
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in scored.collect()] == [(1, 0.25)]
