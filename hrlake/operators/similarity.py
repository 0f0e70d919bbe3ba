"""Near-duplicate script texts by MinHash and banded LSH, checked exactly.

A script's tokens are its maximal runs of letters, digits and _,
lower-cased; its shingles are the distinct runs of 3 consecutive tokens,
hashed to 64 bits. Only shingles that several scripts have can make two
scripts alike. So scripts that have the same of these, and as many others, form
a class: each is equally similar to any other script, and to the rest of its
class. Scripts made from one template fall into few classes, which are compared
once however many scripts they hold.

Each class gets a MinHash signature of ``bands * rows`` values (100 seeded
minimums, computed as aggregates) over its common shingles, and two classes become
candidates when every value of at least one band agrees. Candidates are
then scored by the exact Jaccard similarity of their scripts, so no reported pair is
below the threshold; with 20 bands of 5 rows a pair at 0.8 is missed
with probability below 0.1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.session import stored

TOKEN_RE = r"[\p{L}\p{N}_]+"
# Rows of a frequent key that a task joins at once.
PART_SIZE = 1000
# Longs in the bitmap of a set.
BITMAP_WORDS = 4


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, k: int = 3) -> DataFrame:
    """(doc, sh): distinct 64-bit hashes of the k-token shingles of each
    text with at least k tokens; shorter texts are left out.

    Tokens are computed in a projection of their own and filtered there,
    so the shingle lambda reads the token array. (A filter on the shingle
    column itself would be pushed below that projection and re-run the
    tokenizing regex for every element.)
    """
    tokens = docs.select(
        F.col(id_col).alias("doc"),
        F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TOKEN_RE), 0).alias("_tok"),
    )
    tok = F.col("_tok")
    shingles = F.transform(
        F.sequence(F.lit(0), F.size(tok) - k),
        lambda i: F.xxhash64(*[F.element_at(tok, i + j + 1) for j in range(k)]),
    )
    return tokens.where(F.size(tok) >= k).select("doc", F.array_distinct(shingles).alias("sh"))


def minhash_signatures(sets: DataFrame, keys: list[str], hashes: str, n: int) -> DataFrame:
    """(*keys, sig, bits): n MinHash values per set, the minimum of a seeded
    re-hash per seed, and a bitmap in which each element flips one bit.

    The sets are exploded to one row per element and all values are
    plain aggregates, so they run in generated code with map-side partial
    aggregation, and a very long script spreads its elements over the
    partial aggregates of the task instead of one array loop.
    """
    elements = sets.select(*keys, F.explode(hashes).alias("_h"))
    mins = [F.min(F.xxhash64("_h", F.lit(seed))).alias(f"_m{seed}") for seed in range(1, n + 1)]
    bit = F.expr("shiftleft(1L, CAST(pmod(_h, 64) AS INT))")
    word = F.pmod(F.shiftright("_h", 6), F.lit(BITMAP_WORDS))
    flips = [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0))).alias(f"_b{i}") for i in range(BITMAP_WORDS)]
    return elements.groupBy(*keys).agg(*mins, *flips).select(
        *keys,
        F.array(*[f"_m{seed}" for seed in range(1, n + 1)]).alias("sig"),
        F.struct(*[f"_b{i}" for i in range(BITMAP_WORDS)]).alias("bits"),
    )


def similarity_classes(sets: DataFrame) -> DataFrame:
    """(doc, class_id, common, n): the shingles that each doc shares with any other, and
    the number of all its shingles. Docs that share none are left out."""
    elements = sets.select("doc", F.size("sh").alias("n"), F.explode("sh").alias("h"))
    common = elements.groupBy("h").agg(F.count("*").alias("docs")).where("docs > 1")
    return (
        elements.join(common.hint("merge"), "h", "left_semi")
        .groupBy("doc", "n")
        .agg(F.array_sort(F.collect_list("h")).alias("common"))
        .select("doc", F.xxhash64("common", "n").alias("class_id"), "common", "n")
    )


def _join_in_parts(left: DataFrame, right: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """Inner join in which the right rows of a frequent key are divided into parts, each
    of which meets all of the key's left rows in a task of its own."""
    counts = right.groupBy(*keys).agg(F.ceil(F.count("*") / PART_SIZE).alias("parts")).hint("merge")
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    left = left.join(counts, keys).withColumn("part", part).drop("parts")
    right = right.join(counts, keys).withColumn("part", F.pmod(F.xxhash64(spread_by), "parts")).drop("parts")
    return left.join(right.hint("merge"), [*keys, "part"]).drop("part")


def _similar_classes(classes: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """(class_a, class_b, similarity) of classes whose scripts are similar enough, each
    pair once; a class comes with itself if its own scripts are.

    Most classes that share a band are not similar. Their bitmaps tell: these differ in no more
    bits than the sets differ in elements. So few pairs leave the join, and no similar one is lost.
    """
    classes = classes.withColumn("n_common", F.size("common"))
    sig = minhash_signatures(classes, ["class_id", "n", "n_common"], "common", bands * rows)
    keyed = sig.select(
        "class_id",
        "n",
        (F.col("n") - F.col("n_common")).alias("own"),
        "bits",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, rows)),
            )
        ).alias("band", "key"),
    )
    keyed = stored(keyed, "class-bands")
    a, b = (keyed.select("band", "key", *(F.col(c).alias(f"{c}_{x}") for c in keyed.columns[:4])) for x in "ab")
    differ = sum((F.bit_count(F.col(f"bits_a._b{i}").bitwiseXOR(F.col(f"bits_b._b{i}"))) for i in range(BITMAP_WORDS)), F.col("own_a") + F.col("own_b"))
    # Sets of together n elements that are similar by t differ in n * (1 - t) / (1 + t) at most.
    near = differ * (1 + threshold) <= (F.col("n_a") + F.col("n_b")) * (1 - threshold) + 1e-6
    candidates = (
        _join_in_parts(a, b, ["band", "key"], "class_id_b")
        .where((F.col("class_id_a") == F.col("class_id_b")) | (F.col("class_id_a") < F.col("class_id_b")) & near)
        .select(F.col("class_id_a").alias("class_a"), F.col("class_id_b").alias("class_b"))
        .distinct()
    )
    ca, cb = (classes.select(*(F.col(c).alias(f"{c.removesuffix('_id')}_{x}") for c in ("class_id", "common", "n"))) for x in "ab")
    return (
        candidates.join(ca.hint("merge"), "class_a")
        .join(cb.hint("merge"), "class_b")
        .withColumn("shared", F.size(F.array_intersect("common_a", "common_b")))
        .withColumn("similarity", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))
        .where(F.col("similarity") >= threshold)
        .select("class_a", "class_b", "similarity")
    )


def near_duplicate_pairs(
    docs: DataFrame,
    id_col: str = "path",
    text_col: str = "sql_text",
    threshold: float = 0.8,
    bands: int = 20,
    rows: int = 5,
) -> DataFrame:
    """Pairs (a < b) of documents with Jaccard similarity >= threshold.

    Returns path_a, path_b and the exact similarity. Pairs of documents appear in the last
    join only, so nothing is stored or shuffled that grows with their number. A large
    class is met in parts, which spreads its pairs over the tasks.
    """
    sets = stored(shingle_sets(docs, id_col, text_col), "shingle-sets")
    members = stored(similarity_classes(sets), "similarity-classes")
    classes = members.groupBy("class_id").agg(F.first("common").alias("common"), F.first("n").alias("n"))
    similar = stored(_similar_classes(stored(classes, "similarity-classes"), threshold, bands, rows), "similar-classes")
    first, second = (members.select(F.col("class_id").alias(f"class_{x}"), F.col("doc").alias(f"doc_{x}")) for x in "ab")
    return (
        _join_in_parts(similar.join(first.hint("merge"), "class_a"), second, ["class_b"], "doc_b")
        .where("class_a < class_b OR doc_a < doc_b")
        .select(
            F.least("doc_a", "doc_b").alias("path_a"),
            F.greatest("doc_a", "doc_b").alias("path_b"),
            "similarity",
        )
    )
