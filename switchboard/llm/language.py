"""Language of web pages from their text, their markup, their address and their host together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.words import LOWER_ASCII, mix, slices
from switchboard.operators.storage import stored

SAMPLE = 5_000
_BUCKETS = 1 << 15
#: A text's letter groups repeat each other, so together they weigh no more than this many.
MOST_GROUPS = 60
_TAGS = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\w+;"


def letter_groups(data: np.ndarray) -> np.ndarray:
    """A bucket for each run of three bytes."""
    text = LOWER_ASCII[data].astype(np.uint64)
    return (mix(text[:-2] | (text[1:-1] << np.uint64(8)) | (text[2:] << np.uint64(16))) >> np.uint64(49)).astype(np.int64)


def language_model(texts: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages, and for each the log chances of letter groups, from at most `sample` labelled texts.

    ``texts`` has text and lang.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for low, _, data, offsets in slices(batch.column("text")):
                for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    if b - a > 2:
                        own = total.setdefault(langs[low + k], np.zeros(_BUCKETS, dtype=np.int64))
                        own += np.bincount(letter_groups(data[a:b]), minlength=_BUCKETS)
        for lang, own in total.items():
            spot = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(spot)), pa.array(spot), pa.array(own[spot])], names=["lang", "bucket", "n"])

    chosen = texts.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("_order"))
    few = chosen.select("_order").distinct().orderBy("_order").limit(sample)
    counts = (chosen.join(F.broadcast(few), "_order").select("text", "lang").mapInArrow(run, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())  # at most a row for each language and bucket
    langs = sorted(counts.lang.unique())
    model = np.full((len(langs), _BUCKETS), 0.5)
    model[[langs.index(x) for x in counts.lang], counts.bucket] += counts.n
    return langs, np.log(model / model.sum(axis=1, keepdims=True))


def text_likelihoods(pages: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """The pages' columns but text, with the log likelihood of the text in each language."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                out = np.zeros((high - low, len(langs)))
                if len(data) > 2:
                    groups = letter_groups(data)
                    begin, end = np.minimum(offsets[:-1], len(groups)), np.minimum(np.maximum(offsets[1:] - 2, offsets[:-1]), len(groups))
                    for k, row in enumerate(shared.value):
                        total = np.concatenate([[0.0], np.cumsum(row[groups])])
                        out[:, k] = total[end] - total[begin]
                    out *= (np.minimum(end - begin, MOST_GROUPS) / np.maximum(end - begin, 1))[:, None]
                part = batch.slice(low, high - low).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out.tolist(), pa.list_(pa.float64()))], names=[*part.schema.names, "text_log"])

    fields = ", ".join(f"{n} {t}" for n, t in pages.dtypes if n != "text")
    return pages.mapInArrow(run, f"{fields}, text_log array<double>")


def identified(pages: DataFrame, langs: list[str], model: np.ndarray, strength: float = 5.0) -> DataFrame:
    """The language of each page (page_id, url, html), by Bayes' rule over four kinds of evidence.

    The text has its likelihood in each language. How often pages of a language declare which language in their
    markup is counted over all pages. The prior of a host is drawn to that of its address suffix, as if that had
    `strength` pages more, and the suffix's to that of all pages. Pages count in these sums by their chances from
    the text alone. What is missing is no evidence: a page without anything has the overall prior, and missing
    hosts and suffixes form groups of their own. Returns page_id, host, declared, lang and chance.
    """
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    ready = pages.select(F.col("page_id"), F.nullif(host, F.lit("")).alias("host"),
                         F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit("")).alias("declared"),
                         F.regexp_replace("html", _TAGS, " ").alias("text"))
    scored = text_likelihoods(ready.withColumn("suffix", F.substring_index("host", ".", -1)), langs, model)
    many = range(len(langs))

    def chances(logs: list) -> list:
        most = F.greatest(*logs) if len(logs) > 1 else logs[0]
        parts = [F.exp(x - most) for x in logs]
        return [p / sum(parts[1:], parts[0]) for p in parts]

    scored = stored(scored.select("page_id", "host", "suffix", "declared", "text_log",
                                  F.array(*chances([F.col("text_log")[k] for k in many])).alias("text_chance")), "page-scores")
    sums = [F.sum(F.col("text_chance")[k]).alias(f"s{k}") for k in many]
    overall = scored.agg(*sums).first()
    pages_in = sum(x or 0 for x in overall)
    share = [((x or 0) + 1) / (pages_in + len(langs)) for x in overall]

    def drawn(groups: DataFrame, key: str, to: list) -> DataFrame:
        total = sum((F.col(f"s{k}") for k in many[1:]), F.col("s0"))
        return groups.select(F.col(key).alias(f"_{key}"), F.array(*[(F.col(f"s{k}") + strength * to[k]) / (total + strength) for k in many]).alias(f"{key}_prior"))

    hosts = scored.groupBy("host", "suffix").agg(*sums).checkpoint()
    suffixes = drawn(hosts.groupBy("suffix").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in many]), "suffix", [F.lit(x) for x in share])
    hosts = drawn(hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix"))), "host", [F.col("suffix_prior")[k] for k in many])
    marks = scored.where("declared IS NOT NULL").groupBy("declared").agg(*sums)
    marks = marks.select(F.col("declared").alias("_declared"), F.array(*[F.log((F.col(f"s{k}") + 0.5) / (pages_in * share[k] + 1)) for k in many]).alias("mark_log"))
    joined = scored.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).join(marks, F.col("declared") == F.col("_declared"), "left")
    posterior = chances([F.col("text_log")[k] + F.log(F.col("host_prior")[k]) + F.coalesce(F.col("mark_log")[k], F.lit(0.0)) for k in many])
    best = F.array_max(F.array(*[F.struct(p.alias("chance"), F.lit(lang).alias("lang")) for p, lang in zip(posterior, langs)]))
    return joined.withColumn("_best", best).select("page_id", "host", "declared", "_best.lang", "_best.chance")


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every page, with a text model learned from labelled documents."""
    langs, model = language_model(spark.read.parquet(f"{tables}/documents.parquet"))
    return identified(spark.read.parquet(f"{tables}/pages.parquet"), langs, model)
