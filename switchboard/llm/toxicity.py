"""Toxic passages: maximal scoring runs of words, weighed by how much more often toxic documents use them.

Each word has log odds under a Dirichlet prior that its stem sets, so an unknown form of a known insult counts
too. A document's passages are all maximal scoring segments of its words, found in one scan (Ruzzo and Tompa).
The best segment of harmless text follows an extreme-value law that grows with the text's length; passages that
the law does not explain are significant, and together they give the document's chance of being toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.llm.quality import fitted
from switchboard.llm.words import ALPHANUMERIC, Spans, mix, slices, spans

LABELLED = 20_000
_STEM = 4  # letters
_PRIOR = 5.0  # documents that a prior counts for
_DRIFT = 1.0  # taken from each word's log odds, so that harmless text loses score as it goes on
_SURE = 2.0  # standard deviations taken from its share of toxic documents, since rare words stand in toxic documents by chance
_SIGNIFICANT = 0.05  # chance that harmless text of this length has such a passage


@dataclass
class Evidence:
    """How many toxic and harmless documents have each unit, which is a word or a stem; units ascend."""

    units: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    share: float  # of toxic documents

    def counts(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.units):
            return np.zeros(len(units)), np.zeros(len(units))
        at = np.minimum(np.searchsorted(self.units, units), len(self.units) - 1)
        known = self.units[at] == units
        return np.where(known, self.toxic[at], 0.0), np.where(known, self.clean[at], 0.0)

    def scores(self, words: np.ndarray, stems: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """Cautious log odds of each word; `own` is its document's label if that document was counted itself."""
        mean = self.share
        for units in (stems, words):
            toxic, clean = self.counts(units)
            if own is not None:
                toxic, clean = np.maximum(toxic - own, 0), np.maximum(clean - (1 - own), 0)
            known = toxic + clean + _PRIOR
            mean = (toxic + _PRIOR * mean) / known
        least = np.maximum(mean - _SURE * np.sqrt(mean * (1 - mean) / (known + 1)), mean / 10)
        return np.log(least / (1 - least)) - np.log(self.share / (1 - self.share)) - _DRIFT


def word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[Spans, np.ndarray, np.ndarray]:
    """The words of each text with the hashes of the words and of their stems."""
    found = spans(data, offsets, ALPHANUMERIC)
    letters = np.flatnonzero((found.data & 0xC0) != 0x80)  # where each character starts
    last = np.searchsorted(letters, found.starts) + _STEM
    ends = np.append(letters, np.full(_STEM + 1, len(found.data)))[last]
    stems = Spans(found.data, found.starts, np.minimum(ends, found.ends), found.first)
    return found, found.hashes(), mix(stems.hashes() + np.uint64(1))


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a row of scores, in linear time.

    Neighbours of one sign are taken together first; that changes no segment, and few words have positive scores.
    """
    positive = scores > 0
    if not positive.any():
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[False], positive, [False]])))
    total = np.concatenate([[0.0], np.cumsum(scores)])
    out: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum up to the end, last one with a smaller sum before
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        left, right = total[start], total[end]
        while True:
            at = len(out) - 1
            while at >= 0 and out[at][2] >= left:
                at = out[at][4]
            if at < 0 or out[at][3] >= right:
                out.append((start, end, left, right, at))
                break
            start, left = out[at][0], out[at][2]  # joins all segments from there on
            del out[at:]
    return [(start, end, float(right - left)) for start, end, left, right, _ in out]


@dataclass
class Law:
    """Of harmless texts with n words, a share of exp(-n * exp(place - rate * score)) has no segment above a score."""

    rate: float
    place: float

    def surprise(self, score: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Minus the logarithm of how many such segments a harmless text of this length would have."""
        return self.rate * score - self.place - np.log(np.maximum(words, 1))


def extreme_law(best: np.ndarray, words: np.ndarray) -> Law:
    """The law that has the median and the 95th percentile of harmless texts' best segments; texts without any count as score 0."""
    if not len(best):
        return Law(1.0, 0.0)
    rate, middle, high = 1.0, -np.log(np.log(2)), -np.log(-np.log(0.95))
    for _ in range(20):  # the length's part depends on the rate
        low, top = np.quantile(best - np.log(np.maximum(words, 1)) / rate, [0.5, 0.95])
        rate = float(np.clip((high - middle) / max(top - low, 1e-3), 0.05, 3.0))
    low = np.quantile(best - np.log(np.maximum(words, 1)) / rate, 0.5)
    return Law(rate, float(rate * low - middle))


def summary(found: list[tuple[int, int, float]], words: int, law: Law) -> tuple[list[tuple[int, int, float]], list[float]]:
    """The segments that no harmless text of this length would have together, and how surprising they and the best one are.

    Of harmless texts where a segment above a score is expected e times, e**r / r! have r of them. The r best segments
    with the smallest such chance are returned, if it is small enough.
    """
    if not found:
        return [], [0.0, 0.0]
    order = sorted(range(len(found)), key=lambda i: -found[i][2])
    each = law.surprise(np.array([found[i][2] for i in order]), np.full(len(found), words))
    together = np.cumsum(each) + np.cumsum(np.log(np.arange(1, len(found) + 1)))
    most = int(together.argmax())
    return ([found[i] for i in sorted(order[: most + 1])] if together[most] > -np.log(_SIGNIFICANT) else []), [max(float(together[most]), 0.0), max(float(each[0]), 0.0)]


@dataclass
class Model:
    evidence: Evidence
    law: Law
    weights: np.ndarray

    def chance(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(facts(surprise) @ self.weights, -30, 30)))


def facts(surprise: np.ndarray) -> np.ndarray:
    return np.concatenate([np.log1p(surprise), np.ones((len(surprise), 1))], axis=1)


def trained(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Model:
    """A model from at most `labelled` labelled documents, chosen by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1). When the document chances are fitted, each
    document's own words are first taken out of the counts. Without labels of both kinds nothing counts as toxic.
    """
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                found, words, stems = word_units(data, offsets)
                of = np.tile(found.texts(), 2)
                units = np.concatenate([words, stems])
                order = np.lexsort((of, units))
                units, of = units[order], of[order]
                new = np.append(True, (units[1:] != units[:-1]) | (of[1:] != of[:-1]))[: len(units)]  # once for each document
                units, of = units[new], of[new]
                first = np.flatnonzero(np.append(True, units[1:] != units[:-1])[: len(units)])
                toxic = np.asarray(batch.column("toxic").slice(low, high - low)).astype(np.int64)
                if len(first):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(units[first].view(np.int64)), pa.array(np.add.reduceat(toxic[of], first)), pa.array(np.add.reduceat(1 - toxic[of], first))],
                        names=["unit", "toxic", "clean"])

    kinds = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    # A unit of one document has nothing to say of others. The rest is bounded by the size of the sample.
    units = (texts.mapInArrow(count, "unit long, toxic long, clean long").groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where("toxic + clean > 1").toPandas())
    keys = units.unit.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    share = (kinds.get(1, 0) + 0.5) / (sum(kinds.values()) + 1)
    evidence = Evidence(keys[order], units.toxic.to_numpy(np.float32)[order], units.clean.to_numpy(np.float32)[order], share)
    if len(kinds) < 2:
        return Model(evidence, Law(1.0, 0.0), np.array([0.0, 0.0, -5.0]))
    shared = docs.sparkSession.sparkContext.broadcast(evidence)

    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                labels = batch.column("toxic").slice(low, high - low)
                found, words, stems = word_units(data, offsets)
                scores = shared.value.scores(words, stems, np.asarray(labels)[found.texts()])
                each = [[s for _, _, s in segments(scores[a:b])] for a, b in zip(found.first[:-1], found.first[1:])]
                yield pa.RecordBatch.from_arrays([labels, pa.array(np.diff(found.first)), pa.array(each, pa.list_(pa.float64()))],
                                                 names=["toxic", "words", "scores"])

    rows = texts.mapInArrow(segmented, "toxic int, words long, scores array<double>").toPandas()
    best, words, toxic = rows.scores.map(lambda s: max(s, default=0.0)).to_numpy(), rows.words.to_numpy(), rows.toxic.to_numpy()
    law = extreme_law(best[toxic == 0], words[toxic == 0])
    surprise = np.array([summary([(0, 0, s) for s in each], n, law)[1] for each, n in zip(rows.scores, words)])
    return Model(evidence, law, fitted(facts(surprise), toxic))


PASSAGES = T.ArrayType(T.StructType([T.StructField("first_word", T.LongType()), T.StructField("words", T.LongType()),
                                     T.StructField("score", T.DoubleType()), T.StructField("text", T.StringType())]))


def scored(docs: DataFrame, model: Model, kept: list[str] | None = None) -> DataFrame:
    """The documents, or their columns `kept`, as a struct `row`, with their significant passages and their chance of being toxic.

    Returns row, score (0 to 1) and passages (first_word, words, score, lower-cased text), in order. Only the text counts. A null or
    empty text has no passages and the chance of a text without any; repeated rows are scored like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.int64()), ("score", pa.float64()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                found, words, stems = word_units(data, offsets)
                scores = known.evidence.scores(words, stems)
                passages, surprise = [], []
                for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
                    own, much = summary(segments(scores[a:b]), b - a, known.law)
                    surprise.append(much)
                    passages.append([{"first_word": i, "words": j - i, "score": s,
                                      "text": found.data[found.starts[a + i] : found.ends[a + j - 1]].tobytes().decode("utf-8", "replace")}
                                     for i, j, s in own])
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(low, high - low), pa.array(known.chance(np.array(surprise))), pa.array(passages, kinds)],
                                                 names=["row", "score", "passages"])

    names = docs.columns if kept is None else kept
    rows = docs.select(F.struct(*names).alias("row"), "text")
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType()), T.StructField("passages", PASSAGES)]))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, its chance of being toxic and its first toxic passage; a fifth of the labels is held out of the training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = trained(docs, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out))
    return scored(docs, model, ["doc_id"]).select(F.col("row.doc_id").alias("doc_id"), "score", "passages").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"), F.get("passages", F.lit(0))["text"].alias("first_passage"))
