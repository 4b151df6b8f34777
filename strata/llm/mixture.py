"""Mixing sources to target weights, as a minimum-cost flow over membership patterns.

Documents that belong to the same set of sources are one pattern.  A small flow
problem over the patterns decides how many words each pattern gives to each source,
where every further repetition of a text costs more than the one before.  Seeded
draws then pick the documents that are repeated or left out.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.rows import number_unnamed
from strata.sources.files import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
# Patterns and sources are few by nature; more than this many are refused, not cut.
MAX_PATTERNS = 10_000
# Documents of one pattern and size are numbered in this many independent parts.
PARTS = 64


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, most: float = MAX_REPEATS) -> dict:
    """Shares of the total size in proportion to ``weights``, none above ``most`` times its source.

    What a capped source cannot take is shared out again by weight until no source is
    above its cap.  Sources of size 0 get 0.
    """
    open_sources = {s for s in sizes if sizes[s] > 0}
    targets = {s: 0.0 for s in sizes}
    rest = float(sum(sizes.values()))
    while open_sources:
        share = rest / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: share * weights[s] for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        rest -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route_words(patterns: dict, targets: dict, repeats: int = MAX_REPEATS) -> dict:
    """Words that each pattern gives to the mix, by successive cheapest augmenting paths.

    ``patterns`` maps a tuple of sources to the words of its documents.  A pattern's
    first use is free and the ``k``-th costs ``k - 1`` per word, so repetitions are
    spread evenly before any text is repeated more often.  If overlaps leave a target
    out of reach, the flow comes as near to it as the patterns allow.
    """
    nodes = {("start",): 0, ("end",): 1}
    node = lambda key: nodes.setdefault(key, len(nodes))
    edges: list[list] = []  # to, capacity left, cost; the reverse edge is at index ^ 1
    out: dict[int, list[int]] = {}

    def add(a: int, b: int, capacity: float, cost: int) -> None:
        for start, edge in ((a, [b, capacity, cost]), (b, [a, 0.0, -cost])):
            out.setdefault(start, []).append(len(edges))
            edges.append(edge)

    given = {}
    for members, words in patterns.items():
        given[members] = len(edges)
        for k in range(repeats):
            add(0, node(("pattern", members)), float(words), k)
        for source in members:
            add(node(("pattern", members)), node(("source", source)), math.inf, 0)
    for source, target in targets.items():
        add(node(("source", source)), 1, target, 0)
    least = 1e-9 * max(1.0, sum(targets.values()))

    while True:
        cost, waiting = {0: 0}, deque([0])
        while waiting:  # Bellman-Ford: costs of reverse edges are negative
            a = waiting.popleft()
            for i in out.get(a, ()):
                b, left, price = edges[i]
                if left > least and cost[a] + price < cost.get(b, math.inf):
                    cost[b] = cost[a] + price
                    waiting.append(b)
        if 1 not in cost:
            break
        # Fill every path of this cost before the costs are computed again.
        tried = {a: 0 for a in out}
        path: list[int] = []
        at, on_path = 0, {0}
        while True:
            if at == 1:
                flow = min(edges[i][1] for i in path)
                for i in path:
                    edges[i][1] -= flow
                    edges[i ^ 1][1] += flow
                path, at, on_path = [], 0, {0}
                continue
            choices = out.get(at, [])
            while tried[at] < len(choices):
                b, left, price = edges[choices[tried[at]]]
                if left > least and b not in on_path and cost.get(b) == cost[at] + price:
                    break
                tried[at] += 1
            if tried[at] < len(choices):
                path.append(choices[tried[at]])
                at = edges[path[-1]][0]
                on_path.add(at)
            elif path:
                on_path.discard(at)
                at = edges[path.pop() ^ 1][0]
                tried[at] += 1
            else:
                break
    return {members: sum(edges[first + 2 * k + 1][1] for k in range(repeats)) for members, first in given.items()}


def _spread(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents of each size class get one more use, so that the words add up.

    Classes come from the largest documents to the smallest.  Each takes its share and
    hands the rounding error on, which ends below half of one of the smallest texts.
    """
    for group in groups:
        group = group.sort_values(["size", "part"], ascending=[False, True])
        share, owed, extra = float(group["share"].iloc[0]), 0.0, []
        for size, docs in zip(group["size"], group["docs"], strict=True):
            owed += share * size * docs
            n = min(docs, max(0, math.floor(owed / size + 0.5))) if size else 0
            owed -= n * size
            extra.append(n)
        yield group.assign(extra=extra)[["pattern", "size", "part", "extra"]]


def mix_sources(sized: DataFrame, weights: dict, id_col: str, size_col: str, members_col: str) -> tuple[DataFrame, dict]:
    """``id_col, size_col, members_col, uses`` for every row, and the targets by source.

    ``members_col`` is an array of the sources a document belongs to (a null member is
    a source of its own).  ``uses`` says how often the mix takes the document, from 0 to
    ``MAX_REPEATS``.  The same rows give the same mix, however they are partitioned.
    Documents without words are taken once.  Only the word totals of the patterns reach
    the driver; more than ``MAX_PATTERNS`` of them raise a ``ValueError``.
    """
    totals = sized.groupBy(members_col).agg(F.sum(size_col).alias("words")).limit(MAX_PATTERNS + 1).collect()
    if len(totals) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources; group small sources first")
    patterns = {tuple(r[members_col]): int(r["words"]) for r in totals}
    sizes: dict = {}
    for members, words in patterns.items():
        for source in members:
            sizes[source] = sizes.get(source, 0) + words
    total = sum(patterns.values())
    targets = capped_targets(sizes, weights)
    if sum(sizes.values()) > total:  # overlapping sources: share out what there is, not the sum of overlaps
        targets = {s: t * total / sum(sizes.values()) for s, t in targets.items()}
    routed = route_words(patterns, targets)

    rounds = {m: min(MAX_REPEATS, routed[m] / w) if w else 1.0 for m, w in patterns.items()}
    schema = f"members {sized.schema[members_col].dataType.simpleString()}, pattern int, whole int, share double"
    rows = [(list(m), i, int(x + 1e-9), max(0.0, x - int(x + 1e-9))) for i, (m, x) in enumerate(rounds.items())]
    plan = F.broadcast(sized.sparkSession.createDataFrame(rows, schema))  # at most MAX_PATTERNS rows

    draw = F.xxhash64(F.lit(SEED), id_col)
    docs = sized.join(plan, F.col(members_col).eqNullSafe(F.col("members"))).withColumns({"draw": draw, "part": F.pmod(draw, F.lit(PARTS)).cast("int")})
    classes = docs.filter("share > 0").groupBy("pattern", F.col(size_col).alias("size"), "part").agg(F.count("*").alias("docs"), F.first("share").alias("share"))
    extra = classes.groupBy("pattern").applyInPandas(_spread, "pattern int, size long, part int, extra long")
    order = Window.partitionBy("pattern", size_col, "part").orderBy("draw", id_col)
    numbered = docs.withColumn("place", F.row_number().over(order)).join(extra.withColumnRenamed("size", size_col), ["pattern", size_col, "part"], "left")
    uses = F.col("whole") + F.when(F.col("place") <= F.col("extra"), 1).otherwise(0)
    return numbered.select(id_col, size_col, members_col, uses.alias("uses")), targets


def _by_source(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, dict]:
    """Documents with their size and their one source, and the weights 5, 2, 1 by source name."""
    sized = docs.select(id_col, word_count("text").alias("size"), F.array("source").alias("sources"))
    names = [r[0] for r in docs.select("source").distinct().limit(MAX_PATTERNS + 1).collect()]
    ordered = sorted(names, key=lambda s: (s is None, s or ""))
    return sized, {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(ordered)}


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the weighted mix takes, beside its source's size and target."""
    sized, weights = _by_source(read_table(spark, tables, "documents"))
    sized = sized.checkpoint()
    mix, targets = mix_sources(sized, weights, "doc_id", "size", "sources")
    sizes = sized.groupBy(F.col("sources")[0].alias("name")).agg(F.sum("size").alias("source_size")).limit(MAX_PATTERNS)
    target = spark.createDataFrame(list(targets.items()), "target_name string, target double")
    sources = F.broadcast(sizes.join(target, F.col("name").eqNullSafe(F.col("target_name"))))
    return mix.join(sources, F.col("sources")[0].eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the weighted mix; one that the mix repeats is there as often.

    Every row without an id is a document of its own.
    """
    rows = number_unnamed(docs, "doc_id", "_unnamed").withColumn("_row", F.struct("_unnamed", "doc_id"))
    sized, weights = _by_source(rows, "_row")
    mix, _ = mix_sources(sized.checkpoint(), weights, "_row", "size", "sources")
    uses = mix.filter("uses > 0").groupBy("_row").agg(F.max("uses").alias("_uses"))
    return rows.join(uses, "_row").withColumn("_use", F.explode(F.sequence(F.lit(1), "_uses"))).select(*docs.columns)
