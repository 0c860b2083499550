"""Near-duplicate vectors by sorted passes over random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.sharding import numbered
from switchboard.operators.clusters import component_roots
from switchboard.operators.storage import stored

WINDOW = 256
MISSED = 0.02
SAMPLE = 2048
_CODE = 63


def needed_passes(vectors: int, cosine: float, window: int = WINDOW, missed: float = MISSED) -> int:
    """Passes after which a pair at the threshold is missed with a chance of at most `missed`, if vectors spread evenly.

    Two vectors meet if they agree in the leading bits that part the sorted order into windows.
    """
    agree = 1 - math.acos(cosine) / math.pi
    together = agree ** max(0.0, math.log2(max(vectors, 1) / window))
    return max(1, math.ceil(math.log(missed) / math.log(max(1e-12, 1 - together)))) if together < 1 else 1


def units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    out = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def projection_codes(classes: DataFrame, passes: range, centres: dict[int, np.ndarray]) -> DataFrame:
    """(pass, width, code, key): for each pass, the signs of 63 random projections in one number.

    Vectors are projected as seen from the centre of their width, so that a direction common to all parts none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[tuple[int, int], np.ndarray] = {}
        weights = 1 << np.arange(_CODE - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            widths = np.asarray(batch.column("width"))
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                rows = units(part.column("vector")) - centres.get(width, 0)
                for k in passes:
                    if (k, width) not in planes:
                        planes[k, width] = np.random.default_rng([k, width]).standard_normal((width, _CODE))
                    codes = ((rows @ planes[k, width]) > 0).astype(np.int64) @ weights
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), k)), part.column("width"), pa.array(codes), part.column("key")],
                                                     names=["pass", "width", "code", "key"])

    return classes.select("width", "vector", "key").mapInArrow(run, "pass long, width long, code long, key long")


def smallest_reached(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches over any number of them."""
    close = close | np.eye(len(close), dtype=bool)
    label = np.arange(len(close))
    while True:
        least = np.where(close, label, len(close)).min(axis=1, initial=len(close))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def window_links(table: pa.Table, cosine: float) -> pa.Table:
    """Links that join all classes of a window and the next which close pairs join there, directly or over others."""
    one, two = [], []
    for width in set(table.column("width").to_pylist()):
        part = table.filter(pa.compute.equal(table.column("width"), width)).combine_chunks()
        keys, own, rows = np.asarray(part.column("key")), np.asarray(part.column("own")), units(part.column("vector").combine_chunks())
        order = np.argsort(keys, kind="stable")
        keys, own, rows = keys[order], own[order], rows[order]
        close = (rows @ rows.T >= cosine) & (own[:, None] | own)
        some = np.flatnonzero(close.sum(axis=1) > close.diagonal())
        first = some[smallest_reached(close[np.ix_(some, some)])]
        linked = keys[first] < keys[some]
        one.append(keys[some][linked])
        two.append(keys[first[linked]])
    one, two = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (one, two))
    return pa.table({"src": one, "dst": two})


def sampled(classes: DataFrame, count: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Keys and unit vectors of about `SAMPLE` classes, by width. Keys are hashes, so the lowest are a fair sample."""
    below = min((1 << 63) - 1, (1 << 64) * SAMPLE // max(count, 1) - (1 << 63))
    table = classes.where(F.col("key") <= below).select("width", "key", "vector").toArrow()
    out = {}
    for width in set(table.column("width").to_pylist()):
        part = table.filter(pa.compute.equal(table.column("width"), width)).combine_chunks()
        out[width] = np.asarray(part.column("key")), units(part.column("vector").combine_chunks())
    return out


def partners(classes: DataFrame, sample: dict[int, tuple[np.ndarray, np.ndarray]], cosine: float) -> DataFrame:
    """For each sampled class that is close to others, one of them (src, dst), found among all classes."""
    shared = classes.sparkSession.sparkContext.broadcast(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(batch.column("width"))
            for width in set(widths.tolist()) & set(shared.value):
                part = batch.filter(pa.array(widths == width))
                keys, (own, rows) = np.asarray(part.column("key")), shared.value[width]
                close = (rows @ units(part.column("vector")).T >= cosine) & (own[:, None] != keys)
                some = close.any(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(own[some]), pa.array(keys[close[some].argmax(axis=1)])], names=["src", "dst"])

    return classes.select("width", "key", "vector").mapInArrow(run, "src long, dst long").groupBy("src").agg(F.max("dst").alias("dst"))


def pass_links(classes: DataFrame, passes: range, centres: dict[int, np.ndarray], cosine: float) -> DataFrame:
    """Links (src, dst) from comparing each class with its window and the next in the order of each pass."""
    order = numbered(projection_codes(classes, passes, centres), ["pass", "width", "code", "key"], "row").withColumn("window", F.expr(f"row div {WINDOW}"))
    both = order.select("key", F.explode(F.array(F.struct(F.col("window"), F.lit(True).alias("own")),
                                                 F.struct((F.col("window") - 1).alias("window"), F.lit(False).alias("own")))).alias("_at"))
    return (both.select("key", "_at.*").join(classes.select("key", "width", "vector"), "key")
            .groupBy("window").applyInArrow(lambda t: window_links(t, cosine), "src long, dst long"))


def linked_roots(classes: DataFrame, cosine: float) -> DataFrame:
    """The group (v, root) of each class with links, after as many passes as these vectors need.

    Where many vectors share a direction, windows part them by more bits and a pass finds fewer pairs. So the true
    partners of a sample are looked up among all classes, and passes are doubled until at most `MISSED` of them
    are in another group.
    """
    count = classes.count()
    sample = sampled(classes, count)
    centres = {width: rows.mean(axis=0) for width, (_, rows) in sample.items()}
    true = stored(partners(classes, sample, cosine), "vector-partners")
    allowed = MISSED * true.count()
    passes = range(needed_passes(count, cosine))
    roots = component_roots(pass_links(classes, passes, centres, cosine))
    while _apart(true, roots) > allowed:
        passes = range(passes.stop, 2 * passes.stop)
        roots = component_roots(pass_links(classes, passes, centres, cosine).union(roots))
    return roots


def _apart(pairs: DataFrame, roots: DataFrame) -> int:
    """How many pairs have their ends in different groups."""
    for end in ("src", "dst"):
        pairs = (pairs.join(roots.toDF("_v", "_root"), F.col(end) == F.col("_v"), "left")
                 .withColumn(end, F.coalesce("_root", end)).drop("_v", "_root"))
    return pairs.where("src != dst").count()


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Groups of vectors that links of at least `cosine` join, directly or over others.

    ``vectors`` has vec_id (an integer) and embedding (an array of numbers). Equal vectors form one class. In
    each pass the classes are sorted by the concatenated signs of random projections, and each is compared with
    the window it stands in and the next. The number of passes follows the number of classes and how they
    spread, so that the share of missed pairs stays the same. Links of all passes are united; then every class is compared with all of its
    group, in blocks, so n_links has no cap. Vectors that are null, zero, or hold a null or a number that is not
    finite link with nothing, as do vectors of different lengths with each other. Returns vec_id, n_links,
    component_id, the smallest vec_id of the group, and kept, whether that is the row's own.
    """
    fine = ("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
            " AND exists(embedding, x -> x != 0)")
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(F.expr(fine), F.col("embedding").cast("array<double>")).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    classes = stored(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("vector").alias("vector"), F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn("width", F.size("vector").cast("long")),
        "vector-classes")
    roots = linked_roots(classes, cosine)
    groups = roots.union(roots.select("root", "root").distinct()).toDF("key", "root")
    joined = stored(groups.join(classes, "key"), "linked-vectors")
    sizes = joined.groupBy("root").agg(F.min("first").alias("smallest"), F.count(F.lit(1)).alias("_classes"))
    linked = joined.join(sizes, "root").join(group_links(joined, sizes, cosine), "key").select("key", "smallest", "links")
    named = classes.join(linked, "key", "left").select("key", F.coalesce("links", "copies").alias("_links"), F.coalesce("smallest", "first").alias("_first"))
    return (rows.join(named, "key", "left")
            .select("vec_id", F.coalesce(F.col("_links") - 1, F.lit(0)).cast("long").alias("n_links"), F.coalesce("_first", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def group_links(joined: DataFrame, sizes: DataFrame, cosine: float, block: int = 512) -> DataFrame:
    """For each class, how many vectors of its group are close to it, copies and itself included.

    A group is dealt into blocks of about `block` classes; each task compares two blocks.
    """

    def count(table: pa.Table) -> pa.Table:
        rows, left = units(table.column("vector").combine_chunks()), np.asarray(table.column("left"))
        close = rows[left] @ rows[~left].T >= cosine
        return pa.table({"key": np.asarray(table.column("key"))[left], "links": close @ np.asarray(table.column("copies"))[~left]})

    dealt = joined.join(sizes, "root").withColumn("_blocks", F.ceil(F.col("_classes") / block)).withColumn("_own", F.pmod("key", "_blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    sides = [dealt.withColumn("_other", others).select("root", F.col("_own" if left else "_other").alias("a"), F.col("_other" if left else "_own").alias("b"),
                                                       F.lit(left).alias("left"), "key", "vector", "copies") for left in (True, False)]
    return (sides[0].union(sides[1]).groupBy("root", "a", "b").applyInArrow(count, "key long, links long")
            .groupBy("key").agg(F.sum("links").alias("links")))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
