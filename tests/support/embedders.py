"""A fake embedding model for tests."""

import zlib

import numpy as np
from pyspark import Accumulator
from pyspark.sql import SparkSession

from pactmill.operators.embedding import Embedder


def make_counting_embedder(
    spark: SparkSession, dim: int = 64
) -> tuple[Embedder, Accumulator]:
    """Return a random embedder seeded by each text, and an accumulator counting encoded texts."""
    text_count = spark.sparkContext.accumulator(0)

    def encode(batch):
        text_count.add(len(batch))
        seeds = (zlib.crc32(text.encode()) for text in batch.to_pylist())
        return [np.random.default_rng(seed).standard_normal(dim) for seed in seeds]

    return Embedder("counting", encode, dim), text_count
