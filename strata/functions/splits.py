"""Train / validate / test labels for model rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions import as_column

TRAIN, VALIDATE, TEST = "train", "validate", "test"


def hash_bucket(key: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of ``key`` from md5 of ``'<seed>:' || key``.

    The first 8 hex digits of the digest are read as an unsigned integer.  The
    bucket depends only on the key, so it does not change with partitioning, row
    order or reruns, and copies of a key share it.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(key)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def label_from_draw(draw: Column, train: float, validate: float) -> Column:
    """``train`` below ``train``, ``validate`` below ``train + validate``, else ``test``."""
    return (
        F.when(draw.isNull(), F.lit(None).cast("string"))
        .when(draw < F.lit(train), F.lit(TRAIN))
        .when(draw < F.lit(train + validate), F.lit(VALIDATE))
        .otherwise(F.lit(TEST))
    )


def hash_split(key: Column | str, seed: int = 42, train: int = 70, validate: int = 20) -> Column:
    """Split label of a key, reproducible across partitionings (70/20/10 by default)."""
    return label_from_draw(hash_bucket(key, seed), train, validate)


DRAW = "__draw"


def seeded_random_split(draw: str = DRAW, train: float = 0.7, validate: float = 0.2) -> Column:
    """Split label from a uniform draw stored in column ``draw`` (see :func:`with_draw`).

    The draw must be a column, not an inline ``rand()``: each occurrence of
    ``rand`` in a CASE would be its own generator, and short-circuiting would
    put them out of step.
    """
    return label_from_draw(F.col(draw), train, validate)


def with_draw(df, seed: int = 42, draw: str = DRAW):
    """``df`` with a seeded uniform draw in [0, 1) per row.

    The draw depends on the partition a row sits in, so it repeats only for the
    same data and partitioning.  Use :func:`hash_split` when a key exists.
    """
    return df.withColumn(draw, F.rand(seed))
