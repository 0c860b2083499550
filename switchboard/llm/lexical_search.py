"""Ranked search of words: a stored index of blocks, and top documents from accumulators and skipping together.

The index has a row for each block of documents and word, with the documents that hold it and how often. A search
reads only the rows of its words. In each block, the short lists of a query are summed term by term into
accumulators; these then stand beside the long lists as one more list with a known bound, and documents are
visited in order of what they can still reach. Documents that can't reach the best ones so far are skipped.

All sums are whole numbers, so the order of terms and blocks changes nothing. Words are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from switchboard.llm.words import ALPHANUMERIC, mix, slices, spans
from switchboard.operators.storage import stored

BLOCK_DOCS, BLOCK_WORDS = 1 << 15, 1 << 21  # a block is full at as many documents, or distinct words of theirs
QUERIES = 256  # searched together
_ROWS = 1 << 15
INDEX = "block long, term long, docs array<long>, counts array<long>"


def _lists(values: np.ndarray, begin: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(values.astype(np.int64)))


def term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of each text's distinct words, and how many words each text has."""
    found = spans(data, offsets, ALPHANUMERIC)
    terms, of = found.hashes(), found.texts()
    both = mix(terms + of.astype(np.uint64))  # one key to sort by
    order = np.argsort(both)
    both, terms, of = both[order], terms[order], of[order]
    edge = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1], [True]])) if len(terms) else np.zeros(1, np.int64)
    return of[edge[:-1]], terms[edge[:-1]], np.diff(edge), np.diff(found.first)


def lexical_index(docs: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """An index of all documents (doc_id and text), written once in the shared scratch folder.

    Rows have a block, a term, the places of its documents in the block, and its count in each. A block's row without a term
    lists the doc_id of each place and the document's number of words. Repeated rows are documents of their own; null and
    empty texts have no words; a null doc_id is kept as such.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, ...]] = []
        ids: list[pa.Array] = []
        count = words = 0

        def block() -> Iterator[pa.RecordBatch]:
            name = (part << 32) | number
            of, terms, counts, lengths = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((of, terms))
            terms, of, counts = terms[order], of[order], counts[order]
            begin = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1], [True]])) if len(terms) else np.zeros(1, np.int64)
            for low in range(0, len(begin) - 1, _ROWS):
                edge = begin[low : low + _ROWS + 1]
                rows = slice(edge[0], edge[-1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(edge) - 1, name)), pa.array(terms[edge[:-1]].view(np.int64)),
                                                  _lists(of[rows], edge - edge[0]), _lists(counts[rows], edge - edge[0])], names=["block", "term", "docs", "counts"])
            own = pa.concat_arrays(ids)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.nulls(1, pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                                              _lists(lengths, np.array([0, len(own)]))], names=["block", "term", "docs", "counts"])

        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                of, terms, counts, lengths = term_counts(data, offsets)
                held.append((of + count, terms, counts, lengths))
                ids.append(batch.column("doc_id").slice(low, high - low))
                count, words = count + high - low, words + len(terms)
                if count >= block_docs or words >= BLOCK_WORDS:
                    yield from block()
                    held, ids, count, words, number = [], [], 0, 0, number + 1
        if count:
            yield from block()

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX), "lexical-index")


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct words of each query (query, text) with their counts there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in slices(batch.column("text")):
                of, terms, counts, _ = term_counts(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(of + low)), pa.array(terms.view(np.int64)), pa.array(counts)],
                                                 names=["query", "term", "repeats"])

    return queries.mapInArrow(run, "query long, term long, repeats long")


@dataclass
class Postings:
    """A word's documents in a block and what it adds to each one's score."""

    docs: np.ndarray
    gains: np.ndarray
    most: int


def best_documents(lists: list[Postings], ids: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(place, score) of the k best documents of a block with a score of at least `least`; equal scores by smallest id.

    Short lists are summed first. With the sums as one list, the long lists are taken from the one with the highest bound
    on; once the rest can't lift a new document to the k-th best score, only documents seen so far are looked up in it.
    """
    lists = sorted(lists, key=lambda x: len(x.docs))
    total = np.zeros(len(ids), dtype=np.int64)
    short, budget = 0, max(len(ids) // 8, 1)
    while short < len(lists) and (budget := budget - len(lists[short].docs)) >= 0:
        total[lists[short].docs] += lists[short].gains
        short += 1
    seen = np.flatnonzero(total)
    rest = sorted(lists[short:], key=lambda x: -x.most)
    above = np.append(np.cumsum([x.most for x in rest][::-1])[::-1], 0).astype(np.int64)  # what the lists from here on can add

    def kth() -> int:
        return max(least, int(np.partition(total[seen], len(seen) - k)[len(seen) - k])) if len(seen) >= k else least

    bar = kth()
    for i, own in enumerate(rest):
        if above[i] >= bar:  # a document in these lists alone may still get in
            total[own.docs] += own.gains
            seen = np.flatnonzero(total)
        else:
            seen = seen[total[seen] + above[i] >= bar]
            at = np.minimum(np.searchsorted(own.docs, seen), len(own.docs) - 1)
            total[seen] += np.where(own.docs[at] == seen, own.gains[at], 0)
        bar = max(bar, kth())
    seen = seen[total[seen] >= bar]
    order = np.lexsort((ids[seen], -total[seen]))[:k]
    return seen[order], total[seen[order]]


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents of each query: (query, rank, doc_id, score), scores above 0 only, equal ones by ascending doc_id.

    ``queries`` has query (a long) and text. A word weighs the more the fewer documents have it, and its repeats in a document
    count less and less, more so in long documents. Queries without words have no rows, nor have those without a number; a
    repeated number is one query with the words of all its rows.
    """
    chunks = F.lit(queries.count() // QUERIES + 1)
    terms = query_terms(queries.where("query IS NOT NULL").select("query", "text")).groupBy("query", "term").agg(F.sum("repeats").alias("repeats"))
    terms = terms.withColumn("chunk", F.pmod(F.xxhash64("query"), chunks))
    blocks = index.where("term IS NULL").select("block", F.col("docs").alias("ids"), F.col("counts").alias("lengths"))
    whole = blocks.select(F.expr("size(filter(lengths, n -> n > 0))").alias("n"), F.expr("aggregate(lengths, 0L, (s, n) -> s + n)").alias("words")).agg(
        F.sum("n").alias("n"), F.sum("words").alias("words")).first()
    docs, words = whole.n or 0, whole.words or 1
    hits = stored(index.where("term IS NOT NULL").join(terms.select("term").distinct(), "term"), "search-postings")
    weight = F.floor(1000 * F.log((2.0 * docs + 2) / (2 * F.col("df") + 1)))
    weights = hits.groupBy("term").agg(F.sum(F.size("docs")).alias("df")).select("term", weight.cast("long").alias("weight")).where("weight > 0")
    uses = terms.join(weights, "term").groupBy("chunk", "term", "weight").agg(F.collect_list(F.struct("query", "repeats")).alias("uses"))
    rows = hits.join(uses, "term").select("chunk", "block", "docs", "counts", "weight", F.col("uses.query").alias("queries"), F.col("uses.repeats").alias("repeats"))

    def run(key: tuple[pa.Scalar, ...], found: pa.Table, block: pa.Table) -> pa.Table:
        ids, lengths = (block.column(c).combine_chunks().flatten() for c in ("ids", "lengths"))
        ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        length = 12 * (75 + 25 * lengths.to_numpy() * docs // words)
        lists: dict[int, list[Postings]] = {}
        for places, counts, w, own, repeats in zip(*(found.column(c) for c in ("docs", "counts", "weight", "queries", "repeats"))):
            places, counts = places.values.to_numpy(), counts.values.to_numpy()
            gains = w.as_py() * (1_000_000_000 * counts // (1000 * counts + length[places]))
            most = int(gains.max())
            for query, times in zip(own.as_py(), repeats.as_py()):
                lists.setdefault(query, []).append(Postings(places, gains * times if times > 1 else gains, most * times))
        out = [(query, *best_documents(own, ids, k)) for query, own in lists.items()]
        return pa.table({"query": np.repeat(np.array([q for q, *_ in out], np.int64), [len(x) for _, x, _ in out]),
                         "doc_id": np.concatenate([np.zeros(0, np.int64), *(ids[x] for _, x, _ in out)]),
                         "score": np.concatenate([np.zeros(0, np.int64), *(s for *_, s in out)])})

    blocks = blocks.join(rows.select(F.col("chunk").alias("part"), "block").distinct(), "block")
    best = rows.groupBy("chunk", "block").cogroup(blocks.groupBy("part", "block")).applyInArrow(run, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, word by word."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet").select(F.col("item_id").cast("long").alias("query"), "text")
    found = search(lexical_index(spark.read.parquet(f"{tables}/documents.parquet")), items)
    return found.select(F.col("query").alias("item_id"), "rank", "doc_id", "score")
