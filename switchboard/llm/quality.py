"""Document quality from the text and from the site it stands on, by hierarchical empirical Bayes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.llm.set_join import token_sets
from switchboard.llm.words import ALPHANUMERIC, NOT_SPACE, slices, spans

LABELLED = 20_000
_BUCKETS = 1 << 18
_UPPER, _SYMBOL = np.zeros(256, dtype=np.int32), np.zeros(256, dtype=np.int32)
_UPPER[65:91] = 1
_SYMBOL[33:127] = 1
_SYMBOL[48:58] = _SYMBOL[65:91] = _SYMBOL[97:123] = 0
_SYMBOL[[ord(c) for c in ".,;:'\"-?()"]] = 0


def text_words(data: np.ndarray, offsets: np.ndarray):
    """The distinct lower-cased words of each text, without punctuation."""
    found = spans(data, offsets, ALPHANUMERIC)
    texts = np.arange(len(offsets) - 1)
    return token_sets(found.hashes(), found.texts(), texts, texts)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def features(data: np.ndarray, offsets: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """A row for each text: repetition, shouting, symbols, word lengths, size, and its most telling words."""
    words, own = spans(data, offsets, NOT_SPACE), text_words(data, offsets)
    count, size = np.maximum(np.diff(words.first), 1), np.maximum(np.diff(offsets), 1)
    hashes = words.hashes()
    again = np.append(False, hashes[1:] == hashes[:-1])
    again[words.first[:-1][np.diff(words.first) > 0]] = False
    weights = evidence[(own.tokens >> np.uint64(30)).astype(np.int64)]
    top = np.zeros((2, len(count)))
    filled = own.sizes > 0
    if filled.any():
        top[0, filled] = np.maximum.reduceat(weights, own.begin[:-1][filled])
    top[1] = np.log1p(np.diff(np.concatenate([[0.0], np.cumsum(np.maximum(weights - 1, 0.0))])[own.begin]).clip(0))
    return np.stack([own.sizes / count, _sums(again, words.first) / count, _sums(_UPPER[data], offsets) / size, _sums(_SYMBOL[data], offsets) / size,
                     _sums(words.ends - words.starts, words.first) / count / 10, np.log1p(np.diff(words.first)) / 10, *top, np.ones(len(count))], axis=1)


def fitted(rows: np.ndarray, bad: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - bad) + ridge * weights / 10
        curve = (rows * (chance * (1 - chance) + 1e-6)[:, None]).T @ rows + ridge / 10 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def word_evidence(texts: DataFrame) -> np.ndarray:
    """By bucket of words, how much more often bad documents have the word, as a shrunken log ratio."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _BUCKETS), dtype=np.int64)
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                own, bad = text_words(data, offsets), np.asarray(batch.column("bad").slice(low, high - low))
                for kind in (0, 1):
                    total[kind] += np.bincount((own.tokens[bad[own.of()] == kind] >> np.uint64(30)).astype(np.int64), minlength=_BUCKETS)
        spot = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(spot), pa.array(total[0, spot]), pa.array(total[1, spot])], names=["bucket", "good", "bad"])

    counts = (texts.mapInArrow(run, "bucket long, good long, bad long").groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
              .toPandas())  # at most a row for each bucket
    good, bad = np.zeros(_BUCKETS), np.zeros(_BUCKETS)
    good[counts.bucket], bad[counts.bucket] = counts.good, counts.bad
    share = (bad.sum() + 1) / (good.sum() + bad.sum() + 2)
    # As if each word had also stood in five documents of the usual mixture.
    return (np.log((bad + 5 * share) / (good + 5 * (1 - share))) - np.log(share / (1 - share))).astype(np.float32)


def trained(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> tuple[np.ndarray, np.ndarray, float]:
    """Word evidence, weights, and the share of bad documents, from a sample of at most `labelled` labels.

    ``labels`` has doc_id and bad (0 or 1). Half of the sample serves each of the two steps, so that words are
    not weighed on the documents they were counted in. Without labels of both kinds nothing counts as bad.
    """
    sample = (labels.where("doc_id IS NOT NULL AND bad IS NOT NULL").select("doc_id", F.col("bad").cast("int").alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled).withColumn("half", F.pmod(F.hash("doc_id"), F.lit(2))))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    evidence = word_evidence(texts.where("half = 0").select("text", "bad"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                rows = features(data, offsets, evidence)
                yield pa.RecordBatch.from_arrays([pa.array(rows.tolist(), pa.list_(pa.float64())), batch.column("bad").slice(low, high - low)], names=["row", "bad"])

    found = texts.where("half = 1").select("text", "bad").mapInArrow(run, "row array<double>, bad int").toPandas()
    if found.bad.nunique() < 2:
        return evidence, np.append(np.zeros(8), -10.0), 0.01
    return evidence, fitted(np.stack(found.row.to_list()), found.bad.to_numpy()), float(found.bad.mean())


def scored(docs: DataFrame, labels: DataFrame, host: Column, path: Column, labelled: int = LABELLED,
           kept: list[str] | None = None) -> DataFrame:
    """The documents, or their columns `kept`, as a struct `row`, with the chance that each is bad: from its text, and with its site.

    ``docs`` has doc_id and text. Sites form a tree: a path (say a folder) lies on a host. The expected share of
    bad documents of each host is drawn to that of the corpus, and that of each path to its host's, the more so
    the fewer documents it has and the less sites differ from each other. The odds of a document are those of
    its text, moved by the odds of its path against the corpus. A document is left out of the sums of its own site,
    so one that stands alone is judged by its text. Null hosts and paths are sites of their own; a null or empty
    text is scored like any other, texts of any length are read whole, and repeated rows count each.
    Returns row, host, path, text_bad, site_bad and bad.
    """
    evidence, weights, base = trained(docs, labels, labelled)
    shared = docs.sparkSession.sparkContext.broadcast((evidence, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, factors = shared.value
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                chance = 1 / (1 + np.exp(-np.clip(features(data, offsets, known) @ factors, -15, 15)))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("host"), part.column("path"), pa.array(chance)],
                                                 names=["row", "host", "path", "text_bad"])

    def texts(*columns: str) -> DataFrame:
        row = F.struct(*[F.col(c) for c in columns]) if columns else F.struct(F.lit(1).alias("one"))
        rows = docs.select(row.alias("row"), host.cast("string").alias("host"), path.cast("string").alias("path"), "text")
        fields = [f for f in rows.schema.fields if f.name != "text"]
        return rows.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in fields] + [T.StructField("text_bad", T.DoubleType())]))

    paths = texts().groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("text_bad").alias("bad")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    overall, strength = prior(hosts.select(F.col("host_n").alias("n"), F.col("host_bad").alias("bad")))
    _, within = prior(paths.select("n", "bad"))
    sites = paths.join(hosts.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host"))).select(
        "_host", F.col("path").alias("_path"), "n", F.col("bad").alias("path_bad"), "host_n", "host_bad")

    def others(total: str, count: str, share: Column | float, weight: float) -> Column:
        """The expected share of bad ones among a site's other documents."""
        return (F.greatest(F.col(total) - F.col("text_bad"), F.lit(0.0)) + share * weight) / (F.col(count) - 1 + weight)

    def odds(share) -> Column:
        return F.log(share / (1 - share))

    rows = (texts(*(kept or docs.columns)).join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
            .withColumn("site_bad", others("path_bad", "n", others("host_bad", "host_n", overall, strength), within)))
    moved = odds(F.col("text_bad")) + odds(F.col("site_bad")) - odds(F.lit(min(max(overall, 1e-6), 1 - 1e-6)))
    return rows.select("row", "host", "path", "text_bad", "site_bad", (1 / (1 + F.exp(-moved))).alias("bad"))


def prior(groups: DataFrame) -> tuple[float, float]:
    """The overall share, and how many documents it counts for when groups are drawn to it.

    By moments: the spread of the groups' shares, less what chance alone gives groups of their sizes.
    """
    share = F.col("bad") / F.col("n")
    total = groups.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum(share * F.col("bad")).alias("squares"), F.count(F.lit(1)).alias("groups")).first()
    if not total.n:
        return 0.5, 1.0
    mean = min(max(total.bad / total.n, 1e-6), 1 - 1e-6)
    spread = max(0.0, total.squares / total.n - mean**2)
    chance = mean * (1 - mean) * total.groups / total.n
    between = max(spread - chance, 1e-6)
    return mean, max(1.0, mean * (1 - mean) / between - 1)


def bad_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled documents; bad ones are of low quality or toxic."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the chance that it is of low quality or toxic, and whether it is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = scored(docs, bad_labels(spark, tables), F.col("source"), F.col("lang"), kept=["doc_id"])
    return found.select("row.doc_id", "host", "path", "text_bad", "site_bad", "bad", (F.col("bad") < 0.5).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, labelled: int = LABELLED) -> DataFrame:
    """The documents, all columns kept, that are more likely good than bad."""
    return scored(docs, labels, host, path, labelled).where("bad < 0.5").select("row.*")
