"""Office dimension upkeep: name lists, reconciliation, validation, dumps and name clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_name, cluster_key, name_stem, squash_name, strip_space
from ..operators.clusters import connected_components
from ..operators.frames import rows_before_marker
from ..operators.joins import broadcast_if_small, missing_from
from ..session import scratch_path
from ..sources.delimited import export_table, read_delimited
from ..sources.tables import SCHEMAS, Tables

SHEET_MARKER = "Consortia"
OFFICE_NUMBER_PATTERN = r"^[0-9]{2}/[0-9]{4}(-[0-9]+)?\z"


def sheet_offices(contact_sheet: DataFrame, marker: str = SHEET_MARKER) -> DataFrame:
    """(row_no, name): sheet rows before the marker's section (its heading row dropped too), cleaned."""
    kept = rows_before_marker(contact_sheet, "rd_name", marker, "row_no", back=1)
    return kept.where(F.col("rd_name").isNotNull()).select("row_no", clean_name("rd_name").alias("name"))


def contact_sheet_offices(spark: SparkSession, tables: str) -> DataFrame:
    return sheet_offices(Tables(spark, tables).contact_sheet)


def origins_not_in_offices(offices: DataFrame, call_origins: DataFrame) -> DataFrame:
    """Distinct call-origin names (null counted once) that no office carries exactly."""
    names = call_origins.select(F.col("lca").alias("name")).distinct()
    return missing_from(names, offices, "name", "lca")


def unmapped_call_origins(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return origins_not_in_offices(t.offices, t.call_origins)


def office_name_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Three discrepancy lists between the dimension, the contact sheet and the call-origin lists."""
    t = Tables(spark, tables)
    sheet = sheet_offices(t.contact_sheet).select("name")
    lcas = t.offices.select(F.col("lca").alias("name"))
    a = missing_from(lcas, sheet, "name", "name").select(F.lit("offices_not_in_sheet").alias("list"), "name")
    b = missing_from(sheet, t.offices, "name", "lca").select(F.lit("sheet_not_in_offices").alias("list"), "name")
    c = origins_not_in_offices(t.offices, t.call_origins).select(F.lit("origins_not_in_offices").alias("list"), "name")
    return a.unionByName(b).unionByName(c)


def find_offices(offices: DataFrame, pattern: str) -> DataFrame:
    """Offices whose name contains a match of the (Java) regular expression anywhere."""
    return offices.where(F.col("lca").rlike(pattern))


def find_offices_by_pattern(spark: SparkSession, tables: str, pattern: str = "Vale") -> DataFrame:
    return find_offices(Tables(spark, tables).offices, pattern)


def distinct_office_names(spark: SparkSession, tables: str) -> DataFrame:
    return Tables(spark, tables).offices.select("lca").distinct()


def dump_offices(spark: SparkSession, offices: DataFrame, path: str) -> DataFrame:
    """Write the dimension as CSV with a header and NULL for missing values; return the file read back as text."""
    export_table(offices.select(*SCHEMAS["offices"].fieldNames()), path)
    text = T.StructType([T.StructField(n, T.StringType(), True) for n in SCHEMAS["offices"].fieldNames()])
    return read_delimited(spark, path, text, sep=",").fillna("")  # nulls are written as NULL, so what is empty was empty


def office_dimension_dump(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    return dump_offices(spark, Tables(spark, tables).offices, path or scratch_path(spark, "office_dump"))


def validate_offices(offices: DataFrame) -> DataFrame:
    """One row per offices row and rule it breaks: duplicates, padding, nested stems, malformed numbers."""
    o = offices.select("lca", "member_number")
    dup_lca = o.groupBy("lca").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("lca")
    dup_num = (o.groupBy("member_number").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
               .select("member_number"))
    # A row's stem is always inside its own name, so "inside another row's name" means inside >= 2 names.
    stems = o.select(name_stem("lca").alias("_stem")).distinct()
    nested = (stems.join(broadcast_if_small(o.select(F.col("lca").alias("_other")), bound=offices),
                         F.col("_other").contains(F.col("_stem")))
              .groupBy("_stem").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_stem"))
    problems = [
        o.join(dup_lca, "lca", "left_semi").withColumn("problem", F.lit("duplicate_lca")),
        o.join(dup_num, "member_number", "left_semi").withColumn("problem", F.lit("duplicate_number")),
        o.where(F.col("lca") != strip_space("lca")).withColumn("problem", F.lit("padded_lca")),
        o.join(nested, name_stem("lca") == F.col("_stem"), "left_semi").withColumn("problem", F.lit("stem_in_other")),
        o.where(F.exists(F.split(F.col("member_number"), r"\|"), lambda p: ~p.rlike(OFFICE_NUMBER_PATTERN)))
        .withColumn("problem", F.lit("bad_number")),
    ]
    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return out.select("lca", "member_number", "problem")


def office_dimension_validation(spark: SparkSession, tables: str) -> DataFrame:
    return validate_offices(Tables(spark, tables).offices)


def all_office_names(t: Tables) -> DataFrame:
    """Distinct non-null office name spellings from the dimension, chat views, call origins and sheet."""
    names = (t.offices.select(F.col("lca").alias("name"))
             .unionByName(t.chat_daily.select(F.col("lca").alias("name")))
             .unionByName(t.call_origins.select(F.col("lca").alias("name")))
             .unionByName(sheet_offices(t.contact_sheet).select("name")))
    return names.where(F.col("name").isNotNull()).distinct()


def name_clusters(spark: SparkSession, names: DataFrame, min_key: int = 4) -> DataFrame:
    """Cluster names whose keys nest (one key inside the other, the shorter at least ``min_key`` long).

    A key that lies inside another starts with one of the other's pieces of ``min_key`` characters, so
    keys meet by an equi-join on pieces before the substring test. Names sharing a key are linked through it.
    Returns (name, cluster, size): the component's smallest name and its name count.
    """
    keyed = names.select("name", cluster_key("name").alias("key"))
    keys = keyed.where(F.length("key") >= min_key).select("key").distinct()
    starts = F.sequence(F.lit(1), F.length("key") - min_key + 1)
    pieces = keys.select("key", F.explode(F.array_distinct(
        F.transform(starts, lambda i: F.col("key").substr(i, F.lit(min_key))))).alias("_piece"))
    short = keys.select(F.col("key").alias("_short"), F.substring("key", 1, min_key).alias("_piece"))
    links = (pieces.join(short, "_piece").where(F.col("key").contains(F.col("_short")) & (F.col("key") != F.col("_short")))
             .select(F.col("_short").alias("src"), F.col("key").alias("dst")))
    # Vertices: every name, plus one vertex per long-enough key that all its names attach to.
    name_v = keyed.select(F.concat(F.lit("n:"), "name").alias("v"), "name")
    key_v = keys.select(F.concat(F.lit("k:"), "key").alias("v"), F.lit(None).cast("string").alias("name"))
    vertices = name_v.unionByName(key_v)
    edges = (keyed.where(F.length("key") >= min_key)
             .select(F.concat(F.lit("n:"), "name").alias("src"), F.concat(F.lit("k:"), "key").alias("dst"))
             .unionByName(links.select(F.concat(F.lit("k:"), "src").alias("src"),
                                       F.concat(F.lit("k:"), "dst").alias("dst"))))
    # Label each vertex with the smallest name it can reach; key vertices start with no name.
    labels = connected_components(spark, vertices.select("v", F.col("name").alias("label")), edges)
    named = labels.where(F.col("v").startswith("n:")).select(F.substring("v", 3, 1 << 30).alias("name"),
                                                             F.col("label").alias("cluster"))
    sizes = named.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return named.join(sizes, "cluster").select("name", "cluster", "size")


def office_name_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return name_clusters(spark, all_office_names(Tables(spark, tables)))


def closest_offices(unmatched: DataFrame, offices: DataFrame, max_distance: int = 3) -> DataFrame:
    """For each name, the office at the smallest edit distance between normal forms (ties: smallest lca).

    Both sides are dimension-sized lists; the office list is broadcast after a size check and the
    distance is the built-in Levenshtein expression.
    """
    names = unmatched.where(F.col("name").isNotNull()).select("name", squash_name("name").alias("_nf")).distinct()
    office_forms = broadcast_if_small(offices.select("lca", squash_name("lca").alias("_of")).distinct(), bound=offices)
    scored = names.crossJoin(office_forms).select("name", "lca", F.levenshtein("_nf", "_of").alias("d"))
    best = scored.groupBy("name").agg(F.min(F.struct("d", "lca")).alias("_b"))
    return best.select(F.col("name").alias("origin_name"),
                       F.when(F.col("_b.d") <= max_distance, F.col("_b.lca")).alias("office_lca"),
                       F.col("_b.d").cast("int").alias("distance"))


def fuzzy_origin_name_match(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return closest_offices(origins_not_in_offices(t.offices, t.call_origins), t.offices)
