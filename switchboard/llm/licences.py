"""Licences of files, from notices in their text or from the nearest folder above that has one."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.licence_texts import Notice, common_notices
from switchboard.llm.set_join import sorted_within
from switchboard.llm.words import ALPHANUMERIC, Spans, slices, spans
from switchboard.operators.storage import stored

_PASSAGES = 1024
_BLANK = re.compile(rb"\n(?=[ \t\r]*\n)")


class Notices:
    """TF-IDF vectors of the notices; a word that no notice has is as rare as the rarest."""

    def __init__(self, notices: list[Notice]):
        self.names = [n.licence for n in notices]
        found = _words([n.text for n in notices])
        needs, lacks = (_words([" ".join(sorted(x)) for x in sets]) for sets in ([n.needs for n in notices], [n.lacks for n in notices]))
        self.words = np.unique(np.concatenate([x.hashes() >> np.uint64(16) for x in (found, needs, lacks)]))
        counts, self.needs, self.lacks = (self._table(x) for x in (found, needs, lacks))
        rarity = np.log((1 + len(notices)) / (1 + (counts > 0).sum(axis=0))) + 1
        self.weights = np.append(rarity, np.log((1 + len(notices)) / 2) + 1)
        self.vectors = _damped(counts) * rarity
        self.vectors /= np.linalg.norm(self.vectors, axis=1, keepdims=True)

    def _table(self, found: Spans) -> np.ndarray:
        counts = np.zeros((len(self.names), len(self.words)))
        np.add.at(counts, (found.texts(), np.searchsorted(self.words, found.hashes() >> np.uint64(16))), 1)
        return counts

    def best(self, words: np.ndarray, of: np.ndarray, passages: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The nearest notice of each passage and its cosine, or 0 where no notice reaches `least`."""
        tokens = sorted_within(words >> np.uint64(16), of, passages)
        begin = np.flatnonzero(np.append(True, (tokens[1:] != tokens[:-1]) | (of[1:] != of[:-1]))[: len(tokens)])
        counts, tokens, of = np.diff(np.append(begin, len(tokens))), tokens[begin], of[begin]
        spot = np.searchsorted(self.words, tokens)
        spot = np.where(np.append(self.words, np.uint64(0))[spot] == tokens, spot, len(self.words))
        weight = _damped(counts) * self.weights[spot]
        here = spot < len(self.words)
        size = np.bincount(of, weight**2, passages)
        # The cosine is at most the part of the passage's length that words of notices make up.
        near = np.bincount(of, weight**2 * here, passages) >= least**2 * np.maximum(size, 1e-9)
        chosen = np.flatnonzero(here & near[of])
        rows, turn = np.unique(of[chosen], return_inverse=True)
        which, cosine = np.zeros(passages, dtype=np.int64), np.zeros(passages)
        for low in range(0, len(rows), _PASSAGES):
            a, b = np.searchsorted(turn, [low, low + _PASSAGES])
            own = np.zeros((min(_PASSAGES, len(rows) - low), len(self.words)))
            own[turn[a:b] - low, spot[chosen[a:b]]] = weight[chosen[a:b]]
            dots = own @ self.vectors.T / np.sqrt(size[rows[low : low + _PASSAGES]])[:, None]
            some = np.flatnonzero(dots.max(axis=1) >= least)
            has, dots = (own[some] > 0).astype(float), dots[some]
            dots[(has @ self.needs.T < (self.needs > 0).sum(axis=1)) | (has @ self.lacks.T > 0)] = 0
            which[rows[low + some]], cosine[rows[low + some]] = dots.argmax(axis=1), dots.max(axis=1)
        return which, np.where(cosine >= least, cosine, 0)


def _words(texts: list[str]) -> Spans:
    raw = [text.encode() for text in texts]
    return spans(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]).astype(np.int64), ALPHANUMERIC)


def _damped(counts: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0)


def passages(found: Spans) -> Iterator[np.ndarray]:
    """For each word, whether a new passage begins there: for texts, blocks, paragraphs and lines in turn.

    Blank lines part blocks; lines without words, such as a lone comment sign, part paragraphs.
    """
    text = found.texts()
    line = np.cumsum(found.data == 10)[found.starts]
    blank = np.searchsorted([m.start() for m in _BLANK.finditer(found.data.tobytes())], found.starts)
    new = np.append(True, text[1:] != text[:-1])[: len(text)]
    yield new
    for apart, step in ((blank, 1), (line, 2), (line, 1)):
        yield new | np.append(True, apart[1:] >= apart[:-1] + step)[: len(text)]


def noticed(files: DataFrame, notices: list[Notice] | None = None, least: float = 0.6) -> DataFrame:
    """path, and of each file's passage that is nearest to a notice, the licence and the cosine.

    ``files`` has path and text. The whole text, its blocks, paragraphs and lines are all compared, whatever their
    length. A passage must also have the words that tell a licence's version and variant; one that names a licence
    without its version has none. Without such a passage, or with a null text, licence is null and cosine 0. Of equal
    cosines the wider and then the earlier passage counts.
    """
    known = Notices(notices or common_notices())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                found = spans(data, offsets, ALPHANUMERIC)
                text, hashes = found.texts(), found.hashes()
                names, best = [None] * (high - low), np.zeros(high - low)
                for new in passages(found):
                    which, cosine = known.best(hashes, np.cumsum(new) - 1, int(new.sum()), least)
                    of = text[new]
                    hits = np.flatnonzero(cosine)
                    for k in hits[np.lexsort((-cosine[hits], of[hits]))].tolist():
                        if cosine[k] > best[of[k]] + 1e-9:
                            names[of[k]], best[of[k]] = known.names[which[k]], cosine[k]
                yield pa.RecordBatch.from_arrays([batch.column("path").slice(low, high - low), pa.array(names, pa.string()), pa.array(best)], names=["path", "licence", "cosine"])

    return files.select("path", "text").mapInArrow(run, "path string, licence string, cosine double")


def folders(path: str) -> F.Column:
    """All folders above a path, as structs of folder and depth; the top folder is the empty string."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.struct(F.array_join(F.slice(parts, F.lit(1), k), "/").alias("folder"), k.alias("depth")))


def licensed(files: DataFrame, licence_file: str = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$", notices: list[Notice] | None = None, least: float = 0.6) -> DataFrame:
    """The licence of each file: its own, or that of the nearest folder above it with a licence file.

    ``files`` has path, parted by '/', and text. Where a folder has several licence files, the one nearest to
    its notice counts, then the first by name. Returns path, licence, cosine (of the file's own notice) and
    origin: 'own', 'inherited', or null without a licence. A null path has no folder. Repeated rows stay.
    """
    own = stored(noticed(files, notices, least), "licence-notices")
    above = (own.where(F.col("licence").isNotNull() & F.col("path").rlike(licence_file))
             .groupBy(F.when(F.instr("path", "/") > 0, F.regexp_replace("path", "/[^/]*$", "")).otherwise("").alias("folder"))
             .agg(F.min(F.struct((-F.col("cosine")).alias("_c"), "path", "licence")).alias("_best")).select("folder", F.col("_best.licence").alias("_from")))
    places = own.where("licence IS NULL AND path IS NOT NULL").select("path").distinct().select("path", F.inline(folders("path")))
    nearest = places.join(above, "folder").groupBy("path").agg(F.max(F.struct("depth", "_from")).alias("_near")).select(F.col("path").alias("_path"), "_near._from")
    return (own.join(nearest, F.col("licence").isNull() & (F.col("path") == F.col("_path")), "left")
            .select("path", F.coalesce("licence", "_from").alias("licence"), "cosine",
                    F.when(F.col("licence").isNotNull(), "own").when(F.col("_from").isNotNull(), "inherited").alias("origin")))
