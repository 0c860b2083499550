"""Exact similarity join of word sets: rare-token regions, bounds on size, position and difference, exact checks.

Every item (a document, a line) is a set of 48-bit tokens. Equal sets form one class, known by the hash of
the set, and only classes are joined. Tokens are put in one order for the whole corpus, rare ones first; two
sets with Jaccard similarity of at least t then share a token among the first n - ceil(t * n) + 1 of each, so
a class is copied into the region of each of those tokens and meets there every class that it can match.

Inside a region, a pair goes on only if its sizes and its difference signatures allow the similarity. Both are
distances to fixed points: the triangle inequality makes them lower bounds of the difference of two sets. So must
the places of the token in both orders: of the first token that two sets share, all others that they share come after.
Where a class has many partners, as in a group of near copies, a region is joined in steps: such a class meets
its nearest pivot first, then what that has settled is left out and the rest meets more, to the end.

The signatures in a region have a fixed length, which tells little of large sets. Pairs of those must also pass
one that grows with the set before whole sets are compared; it takes a small part of the set's own bytes.

Tokens are known by 48-bit hashes and sets by 64-bit ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.words import mix, slices
from switchboard.operators.storage import stored

SKETCH = 1 << 20
_BLOCKS = 16
_FLOOR = 1e-9  # keeps products such as 0.8 * 5 from being rounded up
HEADS = 4096
PARTNERS = 4
_ROWS = 1 << 17
_SMALL = 64  # tokens; for sets up to this size, the signatures of the regions tell enough
_FIRST = -(1 << 63)  # a missing doc_id comes before all others
_TOKEN = np.uint64((1 << 48) - 1)
_BYTES = 6  # of a token


@dataclass
class TokenSets:
    """Sets of several texts in order; set i holds tokens[begin[i]:begin[i + 1]], distinct and ascending."""

    tokens: np.ndarray
    begin: np.ndarray
    text: np.ndarray  # the text that each set comes from
    part: np.ndarray  # its place there

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.begin)

    def of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.begin) - 1), self.sizes)

    def keys(self) -> np.ndarray:
        """A hash of each set; equal sets have equal keys."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.tokens))])
        return mix(sums[self.begin[1:]] - sums[self.begin[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)


Maker = Callable[[np.ndarray, np.ndarray], TokenSets]


def sorted_within(values: np.ndarray, of: np.ndarray, groups: int) -> np.ndarray:
    """48-bit values sorted inside each group; `of` is the group of each value and ascends."""
    out = np.empty(len(values), dtype=np.uint64)
    for low in range(0, groups, 1 << 16):
        a, b = np.searchsorted(of, [low, low + (1 << 16)])
        part = ((of[a:b] - low).astype(np.uint64) << np.uint64(48)) | values[a:b]
        part.sort()
        out[a:b] = part & _TOKEN
    return out


def token_sets(hashes: np.ndarray, of: np.ndarray, text: np.ndarray, part: np.ndarray) -> TokenSets:
    """Distinct tokens of each set; `of` is the set of each hash and `text`, `part` describe the sets."""
    tokens = sorted_within(hashes >> np.uint64(16), of, len(text))
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (of[1:] != of[:-1])
    return TokenSets(tokens[new], np.concatenate([[0], np.cumsum(np.bincount(of[new], minlength=len(text)))]), text, part)


def buckets(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(28)).astype(np.int64)


def long_signatures(sets: TokenSets) -> pa.Array:
    """Parity bits of each large set, as many as the power of two from its size on; none for small sets.

    A token flips the bit that the last bits of its hash name. Half as many bits are then the one half against the other.
    """
    large = sets.sizes > _SMALL
    bits = np.where(large, 1 << np.ceil(np.log2(np.maximum(sets.sizes, 1))).astype(np.int64), 0)
    begin = np.concatenate([[0], np.cumsum(bits)])
    of = sets.of()
    mine = large[of]
    of = of[mine]
    spot = (mix(sets.tokens[mine]) & (bits[of] - 1).astype(np.uint64)).astype(np.int64)
    flips = np.bincount(begin[of] + spot, minlength=begin[-1]) & 1
    data = np.packbits(flips.astype(bool), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(bits), [None, pa.py_buffer((begin // 8).astype(np.int32)), pa.py_buffer(data)])


PROFILE = "doc_id long, part long, size long, key long, sign binary, block int, counts binary"


def profile(docs: DataFrame, make: Maker) -> tuple[DataFrame, np.ndarray]:
    """One row for each set (doc_id, part, size, key, sign), and how common tokens are, by bucket of tokens.

    ``docs`` has doc_id and text. The counts cover the whole corpus; their logarithms take one byte for each
    of a fixed number of buckets, so that every task can order tokens alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH, dtype=np.int64)
        schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int64()), ("size", pa.int64()), ("key", pa.int64()),
                            ("sign", pa.binary()), ("block", pa.int32()), ("counts", pa.binary())])
        for batch in batches:
            ids = batch.column("doc_id")
            for low, _, data, offsets in slices(batch.column("text")):
                sets = make(data, offsets)
                np.add.at(total, buckets(sets.tokens), 1)
                n = len(sets.text)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(sets.text + low)), pa.array(sets.part, pa.int64()), pa.array(sets.sizes, pa.int64()),
                     pa.array(sets.keys()), long_signatures(sets), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], schema=schema)
        if total.any():
            parts = np.minimum(total, 65535).astype(np.uint16).reshape(_BLOCKS, -1)
            none = pa.nulls(_BLOCKS, pa.int64())
            yield pa.RecordBatch.from_arrays([*[none] * 4, pa.nulls(_BLOCKS, pa.binary()), pa.array(range(_BLOCKS), pa.int32()),
                                              pa.array([x.tobytes() for x in parts], pa.binary())], schema=schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                more = np.frombuffer(counts, dtype=np.uint16).astype(np.uint32)
                sums[block] = sums[block] + more if block in sums else more
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                             names=["block", "counts"])

    found = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PROFILE), "set-profile")
    sums = (found.where("block IS NOT NULL").select("block", "counts").repartition(_BLOCKS, "block")
            .mapInArrow(add, "block int, counts binary").collect())
    sketch = np.zeros((_BLOCKS, SKETCH // _BLOCKS), dtype=np.uint32)
    for row in sums:
        sketch[row.block] = np.frombuffer(row.counts, dtype=np.uint32)
    rarity = np.minimum(8 * np.log2(sketch.reshape(-1) + 1.0), 255).astype(np.uint8)
    return found.where("block IS NULL").select("doc_id", "part", "size", "key", "sign"), rarity


def prefix_rows(sets: TokenSets, docs: np.ndarray | None, rarity: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """For each set, its first tokens by rarity, with what region joins need to know of the set.

    That is the smallest document that has it where the order counts, and a longer signature elsewhere.
    """
    keys, first, copy = np.unique(sets.keys(), return_index=True, return_inverse=True)  # copies in one slice count once
    if docs is not None:
        earliest = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(earliest, copy, docs[sets.text])
    keep = np.zeros(len(sets.text), dtype=bool)
    keep[first] = True
    keep &= sets.sizes > 0
    of = sets.of()
    mine = keep[of]
    tokens, of = sets.tokens[mine], of[mine]
    ranked = sorted_within((rarity[buckets(tokens)].astype(np.uint64) << np.uint64(40)) | (tokens >> np.uint64(8)), of, len(keep))
    sizes = np.where(keep, sets.sizes, 0)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    last = spare(sizes, threshold)
    place = np.arange(len(ranked)) - begin[of]
    chosen = np.flatnonzero(place <= last[of])
    low, high, *more = signatures(tokens, begin, 160 if docs is None else 96)
    source = of[chosen]
    place = 255 * place[chosen] // np.maximum(last[source], 1)
    return {"token": ranked[chosen].view(np.int64), "key": sets.keys()[source],
            "low": low[source].view(np.int64),
            "high": ((high | sizes.astype(np.uint64))[source] | (place.astype(np.uint64) << np.uint64(24))).view(np.int64),
            "doc": more[0][source].view(np.int64) if docs is None else earliest[copy[source]]}


def spare(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """How many tokens of a set a similar one may lack; the last place, from 0, at which their first common one can stand."""
    return sizes - np.ceil(threshold * sizes - _FLOOR).astype(np.int64)


def signatures(tokens: np.ndarray, begin: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parity bits of each set: 64, then 32 above the bits that take its size (24) and a place (8), then up to 64 more.

    Each token flips one bit, so the bits in which two sets differ are at most the tokens in which they do.
    """
    spot = ((mix(tokens) >> np.uint64(40)) * np.uint64(bits)) >> np.uint64(24)
    bit = np.uint64(1) << (spot & np.uint64(63))
    flips = [np.where(spot < 64, bit, np.uint64(0)), np.where((spot >= 64) & (spot < 96), bit << np.uint64(32), np.uint64(0))]
    if bits > 96:
        flips.append(np.where(spot >= 96, np.uint64(1) << ((spot - np.uint64(32)) & np.uint64(63)), np.uint64(0)))
    out = []
    for own in flips:
        run = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(own)]) if len(own) else np.zeros(1, np.uint64)
        out.append(run[begin[1:]] ^ run[begin[:-1]])
    return out


REGION = "token long, key long, low long, high long, doc long"


def regions(docs: DataFrame, make: Maker, rarity: np.ndarray, threshold: float, ordered: bool) -> DataFrame:
    """The classes that each region holds, a row for each slice of the texts that has them."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc_id").fill_null(_FIRST).to_numpy()
            for low, high, data, offsets in slices(batch.column("text")):
                rows = prefix_rows(make(data, offsets), docs[low:high] if ordered else None, shared.value, threshold)
                for at in range(0, len(rows["token"]), _ROWS):
                    yield pa.RecordBatch.from_arrays([pa.array(x[at : at + _ROWS]) for x in rows.values()], names=list(rows))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, REGION)


FOUND = "one long, two long, token long, key long, low long, high long, doc long"
_NAMES = ("token", "key", "low", "high", "doc")


def compare(rows: DataFrame, threshold: float, heads: int, partners: int, ordered: bool) -> DataFrame:
    """Compare the classes of each region with its first `heads` classes, the pivots of the region.

    ``rows`` are region rows, sorted by token; classes of one label need no comparison (without labels, each has its own). Returns the
    pairs (one, two) that sizes, places and signatures allow. A class with more than `partners` of them gets the nearest
    pivot only; its row and those of its other partners are returned as well, to be compared again, and so are all
    rows of regions with more classes than heads.

    If `ordered`, only earlier partners count: a pair belongs to the class whose document comes later, and is left
    out once that one is settled, with the label 0.
    """
    share = (1 - threshold) / (1 + threshold)

    def pairs(of: dict[str, np.ndarray], start: np.ndarray, known: int, again: np.ndarray) -> np.ndarray:
        place = np.arange(len(start)) - start
        size = (of["high"].view(np.uint64) & np.uint64((1 << 24) - 1)).astype(np.float64)
        at = ((of["high"].view(np.uint64) >> np.uint64(24)) & np.uint64(255)).astype(np.float64)
        left = size - at * spare(size, threshold) / 255  # tokens from this one on, or a few more
        bits = of["high"].view(np.uint64) >> np.uint64(32)
        low = of["low"].view(np.uint64)
        finds = np.zeros(len(start), dtype=np.int64)
        nearest, distance = np.zeros(len(start), dtype=np.int64), np.full(len(start), np.inf)
        found = [np.zeros((2, 0), dtype=np.int64)]
        rest = np.flatnonzero((place > 0) & (np.arange(len(start)) >= known))  # earlier rows met in the last chunk
        rest = rest[np.argsort(-place[rest])]  # those that have a k-th head are then the first ones
        above = np.searchsorted(-place[rest], -np.arange(heads))
        # No partner is larger than size / threshold, which bounds the difference before its size is known.
        begin, own_low, widest = start[rest], low[rest], np.minimum(share * size[rest] * (1 + 1 / threshold) + _FLOOR, 64).astype(np.uint8)
        for k in range(heads):
            if not (now := above[k]):
                break
            head = begin[:now] + k
            fits = np.flatnonzero(np.bitwise_count(own_low[:now] ^ low[head]) <= widest[:now])
            one, two = rest[fits], head[fits]
            most = share * (size[one] + size[two]) + _FLOOR
            fits = (np.abs(size[one] - size[two]) <= most) & (of["label"][one] != of["label"][two])
            fits &= size[one] + size[two] - 2 * np.minimum(left[one], left[two]) <= most + 1e-6
            one, two, most = one[fits], two[fits], most[fits]
            apart = np.bitwise_count(low[one] ^ low[two]).astype(np.int64) + np.bitwise_count(bits[one] ^ bits[two])
            if not ordered:
                apart += np.bitwise_count((of["doc"][one] ^ of["doc"][two]).view(np.uint64))
            fits = apart <= most
            one, two, apart = one[fits], two[fits], apart[fits]
            if ordered and len(one):
                turned, alike = of["doc"][one] < of["doc"][two], of["doc"][one] == of["doc"][two]
                found.append(np.stack([one[alike], two[alike]]))  # which of them is later shows in the end
                one, two = np.where(turned, two, one), np.where(turned, one, two)
                fits = ~alike & (of["label"][one] != 0)
                one, two, apart = one[fits], two[fits], apart[fits]
            # A class may stand here twice, as the row and as the head of others, but once as each.
            for now in (one < two, one > two) if ordered else (slice(None),):
                own, other, away = one[now], two[now], apart[now]
                if ordered and len(own):
                    order = np.lexsort((away, own))
                    own, other, away = own[order], other[order], away[order]
                first = np.append(True, own[1:] != own[:-1])[: len(own)]
                closer = first & (away < distance[own])
                nearest[own[closer]], distance[own[closer]] = other[closer], away[closer]
                nth = np.arange(len(own)) - np.maximum.accumulate(np.where(first, np.arange(len(own)), 0)) if len(own) else own
                few = finds[own] + nth < partners
                found.append(np.stack([own[few], other[few]]))
                again[own[~few]] = again[other[~few]] = True
                np.add.at(finds, own, 1)
        many = finds > partners
        both = np.concatenate(found, axis=1)
        alike = of["doc"][both[0]] == of["doc"][both[1]] if ordered else False
        now = ~many[both[0]] | alike
        again[both[:, ~now]] = True
        both = np.concatenate([both[:, now], np.stack([np.flatnonzero(many), nearest[many]])], axis=1)
        return of["key"][both]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(x, pa.int64()) for x in ("one", "two", *_NAMES)])
        held = {x: np.zeros(0, np.int64) for x in (*_NAMES, "label")}
        opened = False  # whether the region of the held rows has been passed on already
        for chunk in chunks(batches, max(1 << 14, _ROWS * PARTNERS // partners)):
            known = len(held["token"])
            of = {x: np.concatenate([held[x], v]) for x, v in one_each(chunk).items()}
            edge = np.ones(len(of["token"]), dtype=bool)
            edge[1:] = of["token"][1:] != of["token"][:-1]
            begin = np.flatnonzero(edge)
            counts = np.diff(np.append(begin, len(edge)))
            start = np.repeat(begin, counts)
            again = np.zeros(len(edge), dtype=bool)
            both = np.sort(pairs(of, start, known, again), axis=0)
            if both.shape[1]:
                both = both[:, np.lexsort(both)]
                both = both[:, np.append(True, (both[:, 1:] != both[:, :-1]).any(axis=0))]
                none = pa.nulls(both.shape[1], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1]), *[none] * len(_NAMES)], schema=schema)
            wide = counts > heads
            wide[0] |= opened and counts[0] > known
            again |= np.repeat(wide, counts)
            if opened:
                again[:known] = False
                again[known : counts[0]] = True
            rest = np.flatnonzero(again)
            if len(rest):
                none = pa.nulls(len(rest), pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, *(pa.array(of[x][rest]) for x in _NAMES)], schema=schema)
            opened = bool(wide[-1]) or (opened and len(counts) == 1)
            last = np.arange(begin[-1], min(begin[-1] + heads, len(edge)))
            held = {x: v[last] for x, v in of.items()}

    label = F.col("label") if "label" in rows.columns else F.col("key").alias("label")
    return rows.select(*_NAMES, label).mapInArrow(run, FOUND)


def one_each(chunk: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The rows, sorted by token, with each class once in a region, next to each other by key and with its first document."""
    region = np.cumsum(np.append(False, chunk["token"][1:] != chunk["token"][:-1])).astype(np.uint64)
    place = (region << np.uint64(32)) | (chunk["key"].view(np.uint64) >> np.uint64(32))
    order = np.argsort(place)
    place, key = place[order], chunk["key"][order]
    new = np.append(True, (place[1:] != place[:-1]) | (key[1:] != key[:-1]))
    firsts = order[new]
    return {x: np.minimum.reduceat(v[order], np.flatnonzero(new)) if x == "doc" else v[firsts] for x, v in chunk.items()}


def chunks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[dict[str, np.ndarray]]:
    """Columns of consecutive batches, joined to at least `least` rows where there are so many."""
    kept, count = [], 0
    for batch in batches:
        if batch.num_rows:
            kept.append(batch)
            count += batch.num_rows
        if count >= least:
            table = pa.Table.from_batches(kept)
            yield {x: table.column(x).to_numpy() for x in table.column_names}
            kept, count = [], 0
    if kept:
        table = pa.Table.from_batches(kept)
        yield {x: table.column(x).to_numpy() for x in table.column_names}


def possible(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose long signatures allow the similarity, with the class that comes first in the corpus as `one`.

    ``classes`` has key, first, size and sign.
    """
    share = (1 - threshold) / (1 + threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.ones(batch.num_rows, dtype=bool)
            most = (share * batch.column("sizes").to_numpy() + _FLOOR).tolist()
            for i, (a, b) in enumerate(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())):
                if a and b:
                    short, long = sorted((a, b), key=len)
                    bits, width = int.from_bytes(long, "little"), 8 * len(long)
                    while width > 8 * len(short):
                        width //= 2
                        bits = (bits >> width) ^ (bits & ((1 << width) - 1))
                    fits[i] = (bits ^ int.from_bytes(short, "little")).bit_count() <= most[i]
            yield batch.select(["one", "two"]).filter(pa.array(fits))

    one = classes.select(F.col("key").alias("one"), F.col("first").alias("_one"), F.col("size").alias("_size"), F.col("sign").alias("a"))
    two = classes.select(F.col("key").alias("two"), F.col("first").alias("_two"), "size", F.col("sign").alias("b"))
    turned = ~(F.col("_one") < F.col("_two"))
    return (pairs.join(one, "one").join(two, "two")
            .select(F.when(turned, F.col("two")).otherwise(F.col("one")).alias("one"), F.when(turned, F.col("one")).otherwise(F.col("two")).alias("two"),
                    (F.col("_size") + F.col("size")).alias("sizes"), "a", "b")
            .mapInArrow(run, "one long, two long"))


def members(docs: DataFrame, firsts: DataFrame, wanted: DataFrame, make: Maker) -> DataFrame:
    """The tokens (key, tokens) of the wanted classes, made anew from the text that has each first.

    ``firsts`` has key and first, which holds the text's doc_id, ``wanted`` has key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            for low, high, data, offsets in slices(batch.column("text")):
                sets = make(data, offsets)
                keys = sets.keys()
                asked = lists.slice(low, high - low)
                pair = np.stack([np.repeat(np.arange(high - low), np.asarray(asked.value_lengths())), np.asarray(asked.flatten())], axis=1)
                chosen = np.flatnonzero(np.isin(mix(keys.view(np.uint64)) + sets.text.astype(np.uint64),
                                                mix(pair[:, 1].astype(np.int64).view(np.uint64)) + pair[:, 0].astype(np.uint64)))
                chosen = chosen[np.unique(keys[chosen], return_index=True)[1]]
                raw = sets.tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_BYTES].tobytes()
                ends = (sets.begin * _BYTES).tolist()
                yield pa.RecordBatch.from_arrays([pa.array(keys[chosen]), pa.array([raw[ends[i] : ends[i + 1]] for i in chosen.tolist()], pa.binary())],
                                                 names=["key", "tokens"])

    lists = firsts.join(wanted, "key").groupBy("first.doc_id").agg(F.collect_list("key").alias("keys"))
    # Most documents have no wanted class. A list of hash buckets, of bounded length, keeps their texts in place.
    lists = stored(lists.withColumnRenamed("doc_id", "_id"), "wanted-classes")
    near = F.broadcast(lists.select(F.pmod(F.xxhash64("_id"), F.lit(SKETCH)).alias("_bucket")).distinct())
    texts = (docs.select(F.col("doc_id").cast("long"), "text").join(near, F.pmod(F.xxhash64("doc_id"), F.lit(SKETCH)) == F.col("_bucket"), "left_semi")
             .join(lists, F.col("doc_id").eqNullSafe(F.col("_id"))))
    return texts.select("text", "keys").mapInArrow(run, "key long, tokens binary")


def verified(pairs: DataFrame, tokens: DataFrame, threshold: float) -> DataFrame:
    """The pairs (one, two) whose sets have at least the similarity; a comparison of whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                raw = np.frombuffer(a.as_py() + b.as_py(), dtype=np.uint8).reshape(-1, _BYTES)
                both = np.zeros((len(raw), 8), dtype=np.uint8)
                both[:, :_BYTES] = raw
                both = both.view("<u8").reshape(-1)
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                fits.append(common >= math.ceil(threshold * (len(both) - common) - _FLOOR))
            yield batch.select(["one", "two"]).filter(pa.array(fits, pa.bool_()))

    return (pairs.join(tokens.select(F.col("key").alias("one"), F.col("tokens").alias("a")), "one")
            .join(tokens.select(F.col("key").alias("two"), F.col("tokens").alias("b")), "two")
            .select("one", "two", "a", "b").mapInArrow(run, "one long, two long"))


def keys_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("one").alias("key")).union(pairs.select("two")).distinct()


def similar_classes(docs: DataFrame, make: Maker, threshold: float, classes: DataFrame, rarity: np.ndarray,
                    settle: Callable[[DataFrame], DataFrame], ordered: bool = False) -> DataFrame:
    """Pairs (one, two) of classes with at least the similarity, as far as `settle` needs them.

    ``classes`` has key, size, sign and first, a struct that orders the classes and holds the doc_id of a text that
    has the class. In each pair, `one` comes first by that order.
    ``settle`` gets the pairs found so far and returns labels (key, label) of classes; pairs of classes with
    equal labels are not looked for any more. If `ordered`, it labels with 0 the classes that need no further
    earlier partner.
    """
    rows = regions(docs, make, rarity, threshold, ordered)
    heads, partners, links = HEADS, PARTNERS, None
    while True:
        found = stored(compare(rows.repartition("token").sortWithinPartitions("token"), threshold, heads, partners, ordered), "set-pairs")
        pairs = stored(found.where("one IS NOT NULL").select("one", "two").distinct(), "set-pairs-once")
        asked = stored(classes.join(keys_of(pairs), "key"), "asked-classes")
        pairs = stored(possible(pairs, asked, threshold), "set-candidates")
        more = stored(verified(pairs, members(docs, asked, keys_of(pairs), make), threshold), "set-links")
        links = more if links is None else links.union(more)
        rest = found.where("token IS NOT NULL").select(*_NAMES)
        if rest.isEmpty():
            return links
        rows = rest.join(settle(links), "key", "left").withColumn("label", F.coalesce("label", "key"))
        heads, partners = heads * 16, partners * 16
