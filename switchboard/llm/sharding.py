"""A reproducible shuffle into shards: row numbers go through a keyed permutation that anyone can compute."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.words import mix
from switchboard.operators.storage import stored

ROUNDS = 6


def permuted(rows: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where each row number below `total` goes; a permutation of all of them.

    A Feistel network permutes the numbers of as many bits as `total` needs. A result beyond `total` goes
    through the network again until it lies inside, which keeps the whole one to one.
    """
    bits = max(2, int(total - 1).bit_length())
    out = rows.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x, high, low = out[walking], bits // 2, bits - bits // 2
        for k in range(ROUNDS):
            left, right = x >> np.uint64(low), x & np.uint64((1 << low) - 1)
            secret = np.uint64((seed * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left = left ^ (mix(right + secret) & np.uint64((1 << high) - 1))
            x, high, low = (right << np.uint64(high)) | left, low, high
        out[walking] = x
        walking = walking[x >= np.uint64(total)]
    return out.astype(np.int64)


def numbered(frame: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """The frame with a column of row numbers from 0 in the given order, which no single task has to see whole.

    The order should tell rows apart; equal rows get numbers that follow each other.
    """
    ready = stored(frame.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_at", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("_at", 33)
    counts = sorted(ready.groupBy(part.alias("part")).count().collect())  # a row for each partition
    begin = np.cumsum([0] + [r["count"] for r in counts]).tolist()
    offsets = frame.sparkSession.createDataFrame([(r.part, b) for r, b in zip(counts, begin)], "_part long, _begin long")
    return (ready.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, F.col("_begin") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_begin"))


def sharded(frame: DataFrame, order: list[str | Column], shards: int, seed: int = 0) -> DataFrame:
    """The frame with the shard and slot of each row, after a shuffle that `order`, `seed` and the rows decide.

    Shards differ by one row at most and their slots have no gaps. Row r of n goes to place
    permuted(r, n, seed); its shard is the place modulo the number of shards, its slot the quotient.
    """
    rows = numbered(frame, order, "_row")
    total = rows.count()

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permuted(row.to_numpy(), total, seed))

    return (rows.withColumn("_place", place("_row")).withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.expr(f"_place div {shards}")).drop("_row", "_place"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents shuffled into eight shards of equal row counts, with the size and checksum of their texts.

    A null text has size 1 and no checksum; repeated rows are placed like any others.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"))
    return sharded(docs, ["doc_id", "text_crc32", "size"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
