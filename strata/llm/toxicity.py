"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is counted on toxic and one on ordinary labelled documents.  Each gives the
probability of a word after the word before it.  Pairs that are rare in a class fall back
to the class's words, and rare words to counts that both classes share, so what is rare
in either is about equally likely under both.

A count is the number of different words seen before a word or pair, not the number of
occurrences: a passage copied into many documents says no more than one of them.

Texts are compared passage by passage: a document is as toxic as the passage whose toxic
log-likelihood exceeds its ordinary one the most, per word.  Long documents would drown a
few insults otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import read_table

# Absolute discount taken from every count and given to the level below.
DISCOUNT = 4.0
PASSAGE_WORDS = 4
HELD_OUT_FOLDS = 5
# Contexts are counted in 32 bits per class.  Nearly full masks tell no more, and occurrences count instead.
CONTEXT_BITS, FULL_MASK = 32, 28
# Entries of a model that every worker may hold (16 bytes each, 256 MB in all).  A larger model is joined with
# every word of every text, which takes several times as much disk as the texts.
HELD_ENTRIES = 16_000_000
# Labels that every executor may hold (some 60 bytes each).
HELD_LABELS = 5_000_000
# The threshold is searched in steps of this size.
STEP = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """``entries`` holds ``key, ratio`` (nats per word) for pairs and words with evidence; ``default`` is for all others."""

    entries: DataFrame
    default: float
    threshold: float


def words_of(text: str | Column) -> Column:
    """Lower-case words, split at white space and punctuation; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")


def _keys(text: str) -> Column:
    """Words as numbers of 32 bits and never 0, so that a pair fits one key and a word is no pair."""
    return F.transform(words_of(text), lambda w: F.pmod(F.xxhash64(w), F.lit(2**32 - 1)) + 1)


def _counted(rows: DataFrame, keys: list[str], context: str) -> DataFrame:
    """Per key and class: occurrences (``seen``) and the number of different contexts (``bad``, ``good``, ``shared``)."""
    bit = F.expr(f"shiftleft(1L, cast({context} % {CONTEXT_BITS} + {CONTEXT_BITS} * toxic as int))")
    seen = [F.sum("toxic").alias("bad_seen"), F.sum(1 - F.col("toxic")).alias("good_seen")]

    def contexts(mask: Column, occurrences: Column) -> Column:
        bits = F.bit_count(mask)
        return F.when(bits < FULL_MASK, F.least(occurrences, -CONTEXT_BITS * F.log(1 - bits / CONTEXT_BITS))).otherwise(occurrences).cast("double")

    masks = {"bad": F.shiftrightunsigned("mask", CONTEXT_BITS), "good": F.col("mask").bitwiseAND(F.lit(2**CONTEXT_BITS - 1))}
    counts = [contexts(mask, F.col(f"{c}_seen")).alias(c) for c, mask in masks.items()]
    shared = contexts(masks["bad"].bitwiseOR(masks["good"]), F.col("bad_seen") + F.col("good_seen")).alias("shared")
    return rows.groupBy(*keys).agg(F.bit_or(bit).alias("mask"), *seen).select(*keys, "bad_seen", "good_seen", *counts, shared)


def _beyond(count: Column) -> Column:
    return F.greatest(count - DISCOUNT, F.lit(0.0))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel | None:
    """Count both models over all ``labelled`` rows and choose the decision threshold.

    The threshold is the one with the best F1 over the training rows, each scored as if
    its own counts had been left out.  Rows without a label are ignored.  None if either
    class is missing.
    """
    rows = labelled.filter(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("int").alias("toxic"), _keys(text_col).alias("word"))
    start = F.array(F.lit(0).cast("long"))
    shifted = rows.select("toxic", F.inline(F.arrays_zip("word", F.concat(start, "word").alias("before"), F.concat(start, start, "word").alias("earlier"))))
    tokens = shifted.filter("word is not null")

    words = _counted(tokens, ["word"], "before").checkpoint()
    below = [F.sum(F.least(c, F.lit(DISCOUNT))) for c in ("bad", "good")]
    bad_total, good_total, shared_total, bad_mass, good_mass = words.agg(F.sum("bad"), F.sum("good"), F.sum("shared"), *below).first()
    if not bad_total or not good_total:
        return None

    def likelihood(count: Column, total: float, mass: float) -> Column:
        return (_beyond(count) + mass * F.col("shared") / shared_total) / total

    bad, good = F.col("bad"), F.col("good")
    own = [("", 0, 0), ("_if_bad", 1, 0), ("_if_good", 0, 1)]  # counts to leave out
    chances = [c for name, b, g in own for c in (likelihood(bad - b, bad_total, bad_mass).alias(f"bad{name}"), likelihood(good - g, good_total, good_mass).alias(f"good{name}"))]
    evidence = (bad > DISCOUNT) | (good > DISCOUNT)
    likely = words.select("word", *chances)
    ratios = lambda top, bottom: [F.log(top(name, b) / bottom(name, g)).alias(f"ratio{name}") for name, b, g in own]
    of_words = words.filter(evidence).select("word").join(likely, "word").select(F.col("word").alias("key"), *ratios(lambda n, _: F.col(f"bad{n}"), lambda n, _: F.col(f"good{n}")))

    pairs = _counted(tokens, ["before", "word"], "earlier").filter(evidence).select("before", "word", bad.alias("pair_bad"), good.alias("pair_good")).checkpoint()
    # What the pairs of a word leave over is the share of its shorter context, alike in both classes.
    taken = pairs.groupBy("before").agg(F.sum(_beyond(F.col("pair_bad")) + _beyond(F.col("pair_good"))).alias("taken"))
    contexts = words.select(F.col("word").alias("before"), "bad_seen", "good_seen").join(taken, "before")
    left = F.greatest(1 - F.col("taken") / (F.col("bad_seen") + F.col("good_seen")), F.lit(0.01))
    after = lambda c: lambda name, out: _beyond(F.col(f"pair_{c}") - out) / F.greatest(f"{c}_seen", F.lit(1)) + left * F.col(f"{c}{name}")
    of_pairs = pairs.join(contexts, "before").join(likely, "word").select(F.shiftleft("before", 32).bitwiseOR(F.col("word")).alias("key"), *ratios(after("bad"), after("good")))

    entries = of_words.union(of_pairs).checkpoint()
    default = float(np.log(bad_mass / bad_total) - np.log(good_mass / good_total))
    marked = labelled.filter(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))
    scored = [_excess(marked.filter(F.col("label") == c), entries.select("key", F.col(f"ratio_if_{n}").alias("ratio")), default, "text") for c, n in ((0, "good"), (1, "bad"))]
    # Equal steps keep what reaches the driver to a few hundred rows.
    tally = scored[0].union(scored[1]).groupBy(F.floor(F.col("excess") / STEP).alias("step")).agg(F.sum("label").alias("bad"), F.count("*").alias("rows"))
    return ToxicityModel(entries.select("key", "ratio"), default, _best_threshold(tally.filter("step is not null").collect()))


def _best_threshold(tally: list) -> float:
    """The excess from which calling documents toxic gives the best F1, halfway to the next lower one that occurs."""
    best, threshold, hits, called = 0.0, float("inf"), 0, 0
    positives, steps = sum(r["bad"] for r in tally), sorted(tally, key=lambda r: -r["step"])
    for r, lower in zip(steps, [*steps[1:], steps[-1]], strict=True):
        hits, called = hits + r["bad"], called + r["rows"]
        if 2 * hits / (called + positives) > best:
            best, threshold = 2 * hits / (called + positives), (r["step"] + lower["step"] + 1) / 2 * STEP
    return threshold


def _excess(docs: DataFrame, entries: DataFrame, default: float, text_col: str) -> DataFrame:
    """``docs`` with ``excess`` in place of the text: that of the most toxic passage, null without words."""
    if entries.count() <= HELD_ENTRIES:
        return _excess_in_tasks(docs, entries, default, text_col)
    return _excess_by_joins(docs, entries, default, text_col)


def _excess_in_tasks(docs: DataFrame, entries: DataFrame, default: float, text_col: str) -> DataFrame:
    """Every task looks the words up in the whole model; nothing is shuffled."""
    held = entries.orderBy("key").toArrow()
    keys, ratios = (held.column(c).to_numpy() for c in ("key", "ratio"))
    model = docs.sparkSession.sparkContext.broadcast((np.append(keys, np.iinfo(np.int64).max), np.append(ratios, default)))
    kept = [c for c in docs.columns if c != text_col]
    schema = docs.select(*kept).schema.add("excess", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = model.value

        def found(wanted: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
            place = np.searchsorted(known, wanted)
            return np.where(known[place] == wanted, values[place], otherwise)

        for batch in batches:
            words = batch.column(len(kept))
            sizes, excess = pa.compute.list_value_length(words).to_numpy(zero_copy_only=False), np.full(len(words), np.nan)
            flat, stops = words.flatten().to_numpy(), np.cumsum(sizes)
            for i in np.flatnonzero(sizes):
                own = flat[stops[i] - sizes[i] : stops[i]] + np.int64(2**31)
                ratio = found(np.append(0, own[:-1]) << 32 | own, found(own, default))
                starts = np.arange(0, max(sizes[i] // PASSAGE_WORDS, 1)) * PASSAGE_WORDS
                excess[i] = (np.add.reduceat(ratio, starts) / np.diff(np.append(starts, sizes[i]))).max()
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(excess, from_pandas=True)], names=schema.names)

    # Moved into the range of an int, the keys take half the memory on their way.
    words = F.transform(_keys(text_col), lambda w: (w - F.lit(2**31)).cast("int"))
    return docs.select(*kept, words.alias("_words")).mapInArrow(score, schema)


def _excess_by_joins(docs: DataFrame, entries: DataFrame, default: float, text_col: str) -> DataFrame:
    """The same by joining every word with the model, for models that no task should hold."""
    rows = docs.withColumns({"_words": _keys(text_col), "_row": F.monotonically_increasing_id()}).drop(text_col).checkpoint()
    both = F.arrays_zip("_words", F.concat(F.array(F.lit(0).cast("long")), "_words").alias("before"))
    words = rows.select("_row", F.size("_words").alias("n"), F.posexplode(both).alias("at", "key")).filter("at < n")
    named = lambda name: entries.select(F.col("key").alias(f"{name}_key"), F.col("ratio").alias(name))
    joined = words.join(named("pair"), F.shiftleft("key.before", 32).bitwiseOR(F.col("key._words")) == F.col("pair_key"), "left").join(named("word"), F.col("key._words") == F.col("word_key"), "left")
    passage = F.least(F.floor(F.col("at") / PASSAGE_WORDS), F.greatest(F.floor(F.col("n") / PASSAGE_WORDS) - 1, F.lit(0)))
    means = joined.groupBy("_row", passage.alias("passage")).agg(F.avg(F.coalesce("pair", "word", F.lit(default))).alias("mean"))
    return rows.drop("_words").join(means.groupBy("_row").agg(F.max("mean").alias("excess")), "_row", "left").drop("_row")


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``score`` in place of the text: from 0 to 1, and 0.5 at the threshold.

    Null and empty texts, and every text if there is no model, score 0.  Each row has its
    own score, also where ids repeat or are missing.
    """
    if model is None:
        return docs.drop(text_col).withColumn("score", F.lit(0.0))
    excess = _excess(docs, model.entries, model.default, text_col)
    score = 1 / (1 + F.exp(F.lit(model.threshold) - F.col("excess")))
    return excess.withColumn("score", F.coalesce(score, F.lit(0.0))).drop("excess")


def fold(id_col: str = "doc_id") -> Column:
    """The fold of a document from the CRC-32 of its id in decimal; fold 0 is held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % HELD_OUT_FOLDS


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` for every document and label with the same ``doc_id``.

    The texts are read several times and are by far the larger side, so the labels go to
    them.  Only more than ``HELD_LABELS`` are joined by a shuffle, and the result is stored
    so that the texts move once.
    """
    stored = labels.checkpoint()
    if stored.count() <= HELD_LABELS:
        return docs.join(F.broadcast(stored), "doc_id").select("text", "toxic")
    return docs.join(stored, "doc_id").select("text", "toxic").checkpoint()


def model_from_tables(spark: SparkSession, docs: DataFrame, tables: str) -> ToxicityModel | None:
    """The model learned from the labelled rows of ``docs`` outside the held-out fold."""
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic").filter(fold() != 0)
    return fit_toxicity(with_labels(docs, labels))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score and decision, with the held-out fold marked."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scores = score_toxicity(docs, model_from_tables(spark, docs, tables))
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the model does not call toxic, unchanged."""
    columns = docs.withColumn("_text", F.col("text"))
    scored = score_toxicity(columns, model_from_tables(spark, docs, tables), "_text")
    return scored.filter("score < 0.5").select(*docs.columns)
