"""Offices of a partner's list found in the own register, although names, numbers and areas have errors and gaps.

Each field of a pair agrees at some level. How often true and chance pairs reach each level is learned from the pairs
themselves, by expectation maximisation, so no labelled links are needed (Fellegi and Sunter's model).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import squash_name

COMMON_SHARE = 0.05  # words of more names than this tell offices apart no more
PREFIX = 2  # letters
_FIELDS = ["name_level", "number_level", "area_level"]


def distinctive_names(lists: list[DataFrame], names: DataFrame) -> list[DataFrame]:
    """Each list with a column `core`: the words of lca that few of `names` have, or all of them if none is left."""
    def words(c: Column) -> Column:
        return F.split(squash_name(c), " ")

    total = names.count()
    common = [r.w for r in names.select(F.explode(F.array_distinct(words(F.col("lca")))).alias("w")).groupBy("w").count()
              .where(F.col("count") > COMMON_SHARE * total).collect()]  # fewer than the words of a name, divided by the share
    known = F.array(*[F.lit(w) for w in common]).cast("array<string>")
    core = F.array_join(F.array_except(words(F.col("lca")), known), " ")
    return [x.withColumn("core", F.when(core == "", squash_name("lca")).otherwise(core)) for x in lists]


def candidate_pairs(records: DataFrame, register: DataFrame) -> DataFrame:
    """Pairs that share an area, a number but for its last character, or the first letters of their distinctive names."""
    keys = {"area": F.lower("group_name"), "number": F.expr("left(member_number, length(member_number) - 1)"), "name": F.left("core", F.lit(PREFIX))}

    def blocked(rows: DataFrame, name: str) -> DataFrame:
        every = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), c.alias("v")) for k, c in keys.items()])).alias("block")
        return rows.select(F.struct(*rows.columns).alias(name), every).where("block.v IS NOT NULL")

    return blocked(records, "a").join(blocked(register, "b"), "block").select("a", "b").distinct()


def levels(pairs: DataFrame) -> DataFrame:
    """The level at which each field agrees: 0 for none, more for closer, null where a side is missing."""
    away = F.levenshtein("a.core", "b.core")
    near = F.greatest(F.length("a.core"), F.length("b.core")) / 3
    name = F.when(away == 0, 3).when(away <= F.least(near, F.lit(2)), 2).when(away <= near, 1).otherwise(0)
    a, b = F.col("a.member_number"), F.col("b.member_number")
    but_last = F.expr("left(a.member_number, length(a.member_number) - 1) = left(b.member_number, length(b.member_number) - 1)")
    number = F.when(a.isNull() | b.isNull(), None).when(a == b, 2).when(but_last, 1).otherwise(0)
    area = (F.lower("a.group_name") == F.lower("b.group_name")).cast("int")
    return pairs.select("a", "b", name.alias("name_level"), number.alias("number_level"), area.alias("area_level"))


def level_weights(patterns: list[tuple], counts: list[int], rounds: int = 200) -> tuple[list[dict[int, float]], float]:
    """By field, the log odds that each level gives for a true pair, and the log odds of a pair before any is known."""
    sizes = np.array(counts, dtype=float)
    chance = np.array([0.9 if all(v in (None, top) or v == top - 1 for v, top in zip(p, (3, 2, 1))) and p[0] else 0.01 for p in patterns])
    for _ in range(rounds):
        share = float(np.clip((chance * sizes).sum() / sizes.sum(), 1e-6, 1 - 1e-6))
        weights = []
        for k in range(len(_FIELDS)):
            seen = {v: np.array([p[k] == v for p in patterns]) for v in {p[k] for p in patterns} - {None}}
            true = {v: (chance * sizes)[m].sum() + 0.1 for v, m in seen.items()}
            other = {v: ((1 - chance) * sizes)[m].sum() + 0.1 for v, m in seen.items()}
            weights.append({v: float(np.log(true[v] / sum(true.values())) - np.log(other[v] / sum(other.values()))) for v in seen})
        prior = float(np.log(share / (1 - share)))
        score = np.array([prior + sum(w[v] for w, v in zip(weights, p) if v is not None) for p in patterns])
        chance = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
    return weights, prior


def linked_offices(records: DataFrame, register: DataFrame, least: float = 0.5) -> DataFrame:
    """For each record of a partner's list, its office in the register: (record_no, lca, member_number, chance), null if none.

    Both lists have lca, member_number and group_name. A pair is linked if it is the best one for both sides and more likely
    true than `least`; equal pairs go to the smaller record, then to the smaller number and name.
    """
    records, register = distinctive_names([records, register.select("lca", "member_number", "group_name").distinct()], register)
    found = levels(candidate_pairs(records, register))
    patterns = found.groupBy(*_FIELDS).count().collect()  # at most 48
    link = F.lit(None).cast("double")
    if patterns:
        weights, prior = level_weights([tuple(r[f] for f in _FIELDS) for r in patterns], [r["count"] for r in patterns])
        parts = [F.coalesce(reduce(lambda c, x: c.when(F.col(f) == x[0], F.lit(x[1])), w.items(), F.when(F.lit(False), 0.0)), F.lit(0.0)) for f, w in zip(_FIELDS, weights)]
        link = 1 / (1 + F.exp(-(F.lit(prior) + sum(parts[1:], parts[0]))))
    tie = [F.desc("chance"), "a.record_no", "b.member_number", "b.lca"]
    best = (found.withColumn("chance", link).where(F.col("chance") > least)
            .withColumn("own", F.row_number().over(Window.partitionBy("a.record_no").orderBy(*tie)))
            .withColumn("theirs", F.row_number().over(Window.partitionBy("b").orderBy(*tie))).where("own = 1 AND theirs = 1")
            .select("a.record_no", "b.lca", "b.member_number", "chance"))
    return records.select("record_no").join(best, "record_no", "left")


def link_quality(links: DataFrame, truth: DataFrame) -> DataFrame:
    """The share of the given links that are right, and of the true links that are given; ``truth`` has a null office for none."""
    both = links.join(truth.select("record_no", F.col("lca").alias("_lca"), F.col("member_number").alias("_number")), "record_no")
    right = (F.col("lca") == F.col("_lca")) & (F.col("member_number") == F.col("_number"))
    return both.agg((F.count_if(right) / F.count("lca")).alias("right"), (F.count_if(right) / F.count("_lca")).alias("found"))
