"""Verbatim passages of benchmark items in documents, found in suffix arrays of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.llm.suffix_array import SuffixArray
from switchboard.llm.words import ALPHANUMERIC, slices, spans

BLOCK_BYTES = 32 << 20
_SLICE = 2 << 20
MATCHES = "array<struct<items: array<string>, start: bigint, item_start: bigint, length: bigint>>"


@dataclass
class Items:
    """Benchmark texts: their words, and the ids of the items that have each text."""

    words: np.ndarray
    first: np.ndarray
    ids: list[list[str]]
    starts: np.ndarray  # of each window in words
    text: np.ndarray  # of each window
    lengths: np.ndarray


def item_block(rows: list, window: int) -> Items:
    """Every window of `window` words of the texts; a shorter text is one window."""
    found = spans(*_joined([r.text for r in rows]), ALPHANUMERIC)
    sizes = np.diff(found.first)
    counts = np.where(sizes >= window, sizes - window + 1, np.minimum(sizes, 1))
    text = np.repeat(np.arange(len(rows)), counts)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts - found.first[:-1], counts)
    return Items(found.hashes(), found.first, [r.ids for r in rows], starts, text, np.minimum(sizes[text], window))


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in raw], dtype=np.int64)]).astype(np.int64)


def find(words: np.ndarray, first: np.ndarray, items: Items, window: int) -> tuple[np.ndarray, ...]:
    """Matches of item windows in texts: which words they cover, and per match text, item text, first word in each, length.

    Matches that go on from word to word are one longer match, the longest verbatim one at that place.
    """
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    array = SuffixArray(words, first, window)
    low, high = array.search(items.words, items.starts, items.lengths)
    counts = high - low
    which = np.repeat(np.arange(len(low)), counts)
    spots = array.order[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts - low, counts)]
    at = np.searchsorted(array.place, spots)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + items.lengths[which], -1)
    order = np.lexsort((at, at - items.starts[which]))
    at, which = at[order], which[order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (which[1:] != which[:-1] + 1) | (items.text[which[1:]] != items.text[which[:-1]])
    begin = np.flatnonzero(new)
    lengths = np.diff(np.append(begin, len(at))) - 1 + items.lengths[which[begin]]
    text, item = np.searchsorted(first, at[begin], side="right") - 1, items.text[which[begin]]
    return np.cumsum(covered[:-1]) > 0, text, item, at[begin] - first[text], items.starts[which[begin]] - items.first[item], lengths


def marked(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document as a struct `row` with what it shares with the benchmark.

    ``docs`` has text and ``benchmark`` has item_id and text; further columns of docs stay in row. Words are runs
    of letters, digits and characters beyond ASCII, lower-cased where A-Z. Returns n_words, n_hit, the words
    that lie in a verbatim copy of `window` consecutive words of an item (of the whole item, if it is shorter),
    matches, the longest verbatim matches with the ids of their items, their first word in the document and in the
    item (from 0) and their length in words, items, the ids of all those items as strings, and longest, the words of
    the longest match. A null text has no words; items without words match nothing; items without an id count as hits
    but are not listed. Repeated rows are marked each, and texts of any length are read whole.

    The benchmark goes to the executors in blocks of at most about `block_bytes`, one after another, each
    through one pass over the documents, which needs no shuffle.
    """
    texts = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    out = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                      F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("binary").alias("hits"),
                      F.array().cast(MATCHES).alias("matches"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(item_block(rows, window))
        out = out.mapInArrow(_marker(shared, window), schema)
    return out.select("row", "n_words", "n_hit", "matches", F.array_distinct(F.flatten("matches.items")).alias("items"),
                      F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest"))


def _marker(shared, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text"), _SLICE):
                part = batch.slice(low, high - low)
                found = spans(data, offsets, ALPHANUMERIC)
                covered, text, *places = find(found.hashes(), found.first, items, window)
                hits, matches = part.column("hits").to_pylist(), part.column("matches").to_pylist()
                count = np.array(part.column("n_hit").to_numpy())
                for doc, item, start, item_start, length in zip(text.tolist(), *(x.tolist() for x in places)):
                    matches[doc].append({"items": items.ids[item], "start": start, "item_start": item_start, "length": length})
                for doc in np.unique(text).tolist():
                    own = covered[found.first[doc] : found.first[doc + 1]]
                    if hits[doc] is not None:
                        own = own | np.unpackbits(np.frombuffer(hits[doc], np.uint8), count=len(own)).astype(bool)
                    hits[doc], count[doc] = np.packbits(own).tobytes(), own.sum()
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("text"), pa.array(np.diff(found.first)), pa.array(count), pa.array(hits, pa.binary()),
                     pa.array(matches, part.schema.field("matches").type)], names=part.schema.names)

    return run


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, all columns kept, that hold no verbatim passage of the benchmark."""
    return marked(docs, benchmark, window).where("n_hit = 0").select("row.*")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, its words, those copied from benchmark items, and a digest of the items."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = marked(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest")
