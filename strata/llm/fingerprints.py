"""SimHash fingerprints and their search within a Hamming radius, in DataFrame functions only."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Longer words are rarer and tell more; a word weighs the square of its length up to this.
WEIGHED_CHARS = 12
RADIUS = 3
BLOCKS = 6
_TWO_LANES = (1 << 32) + 1


def text_fingerprints(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys, fingerprint`` (bigint): every word's hash votes with its weight on each bit.

    The votes for bits ``i`` and ``i + 32`` are added in the two halves of one number.
    They are summed where the text is read, so a text of any length is shuffled as one
    row.  Null and empty texts have the fingerprint 0.  Texts that share their keys are
    taken together.
    """
    words = F.split(F.coalesce(text_col, F.lit("")), r"\s+")
    terms = texts.select(*keys, F.explode(words).alias("_word")).select(
        *keys, F.xxhash64("_word").alias("_hash"), F.pow(F.least(F.length("_word"), F.lit(WEIGHED_CHARS)), 2).cast("long").alias("_weight")
    )
    votes = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_TWO_LANES)) * F.col("_weight")).alias(f"_v{i}") for i in range(BITS // 2)]
    sums = terms.groupBy(*keys).agg(F.sum("_weight").alias("_total"), *votes)

    def bit(i: int) -> Column:
        lane = F.col(f"_v{i % 32}")
        ones = F.shiftrightunsigned(lane, 32) if i >= 32 else lane.bitwiseAND(F.lit((1 << 32) - 1))
        value = (1 << i) - (1 << BITS if i == BITS - 1 else 0)
        return F.when(2 * ones > F.col("_total"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long"))

    return sums.select(*keys, reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(float(BITS))


def _block_keys(fingerprint: str, radius: int, blocks: int) -> Column:
    """The fingerprint as each table sees it: ``radius`` of its blocks blanked out."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in kept)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return F.posexplode(F.array(*[F.col(fingerprint).bitwiseAND(F.lit(m)) for m in masks])).alias("table", "key")


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """``query, match`` for all fingerprints of ``stored`` at most ``radius`` bits from one of ``queries``.

    Both have a ``fingerprint`` column.  ``radius`` differing bits touch at most as many
    blocks, so in some table all kept blocks agree: nothing is missed.  Each value is
    looked up once, however many rows have it; a value matches itself.
    """
    asked = queries.select("fingerprint").distinct().select(F.col("fingerprint").alias("query"), _block_keys("fingerprint", radius, blocks))
    held = stored.select("fingerprint").distinct().select(F.col("fingerprint").alias("match"), _block_keys("fingerprint", radius, blocks))
    near = F.bit_count(F.col("query").bitwiseXOR(F.col("match"))) <= radius
    return asked.join(held, ["table", "key"]).filter(near).select("query", "match").distinct()
