"""Near-duplicate postings: reposts of one job and descriptions that read almost the same.

Both jobs avoid comparing every pair inside a group (one company may hold a
large share of all postings).  They derive join keys under which only real
candidates meet, then verify each candidate exactly:

- reposts: a description is a list of lines; two lists of equal length that
  differ in at most one position share the key "all lines but position i" for
  that i, so a join on (company, title, line count, i, masked hash) finds them;
- similar descriptions: MinHash signatures over 5-token shingles, split into
  bands (locality-sensitive hashing); identical shingle sets are collapsed to
  one representative first, so copies do not flood the buckets, and a short
  sketch of each set rules out unlike texts that share a bucket by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import text_key
from jobsight.operators.graph import connected_components


def _xor_all(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x))


def repost_pairs(current: DataFrame) -> DataFrame:
    """(posting_a, posting_b, company_link, differing_lines) for postings of one company with
    the same normalised title and descriptions of equal line count differing in at most one line.

    The join keys are 64-bit hashes (company, title and line count in `_grp`), so
    the exploded per-line rows stay narrow; every candidate is then checked
    against the real company, title and lines.
    """
    base = (current.where(F.col("title").isNotNull() & F.col("description").isNotNull())
            .select("posting_id", "company_link", text_key(F.col("title")).alias("title_key"),
                    F.split(F.col("description"), "\n", -1).alias("lines")))
    base = base.select("*", F.transform("lines", lambda line, i: F.xxhash64(i, line)).alias("_line_hashes"),
                       F.xxhash64("company_link", "title_key", F.size("lines")).alias("_grp"))
    base = base.withColumn("_all", _xor_all(F.col("_line_hashes")))

    # Identical line lists: equal XOR of position-tagged line hashes.
    same = base.select("_grp", "_all", F.col("posting_id").alias("posting_id_a")) \
        .join(base.select("_grp", "_all", F.col("posting_id").alias("posting_id_b")), ["_grp", "_all"]) \
        .where(F.col("posting_id_a") < F.col("posting_id_b")).select("posting_id_a", "posting_id_b")
    # Exactly one differing position i: equal hashes of everything but line i.
    # Each distinct line list takes part once; its postings are joined to the pairs found.
    lists = base.groupBy("_grp", "_all").agg(F.any_value("_line_hashes").alias("_line_hashes"))
    masked = lists.select("_grp", "_all", F.posexplode("_line_hashes").alias("_pos", "_h")) \
        .select("_grp", "_all", "_pos", F.col("_all").bitwiseXOR(F.col("_h")).alias("_key"))
    near = masked.withColumnRenamed("_all", "_all_a").join(masked.withColumnRenamed("_all", "_all_b"),
                                                           ["_grp", "_pos", "_key"]) \
        .where(F.col("_all_a") < F.col("_all_b")).select("_grp", "_all_a", "_all_b").distinct()
    members = base.select("_grp", "_all", "posting_id")
    one = near.join(members.select("_grp", F.col("_all").alias("_all_a"), F.col("posting_id").alias("_a")), ["_grp", "_all_a"]) \
        .join(members.select("_grp", F.col("_all").alias("_all_b"), F.col("posting_id").alias("_b")), ["_grp", "_all_b"]) \
        .select(F.least("_a", "_b").alias("posting_id_a"), F.greatest("_a", "_b").alias("posting_id_b"))
    cand = same.unionByName(one).distinct()

    # Exact check of each candidate against company, title and the line lists themselves.
    facts = base.select("posting_id", "company_link", "title_key", "lines")
    a = facts.select(*[F.col(c).alias(f"{c}_a") for c in facts.columns])
    b = facts.select(*[F.col(c).alias(f"{c}_b") for c in facts.columns])
    checked = cand.join(a, "posting_id_a").join(b, "posting_id_b").where(
        (F.col("company_link_a") == F.col("company_link_b")) & (F.col("title_key_a") == F.col("title_key_b"))
        & (F.size("lines_a") == F.size("lines_b")))
    differing = F.size(F.filter(F.zip_with("lines_a", "lines_b", lambda x, y: x != y), lambda d: d))
    checked = checked.withColumn("differing_lines", differing.cast("int"))
    return checked.where(F.col("differing_lines") <= 1).select(
        F.col("posting_id_a").alias("posting_a"), F.col("posting_id_b").alias("posting_b"),
        F.col("company_link_a").alias("company_link"), "differing_lines")


def _seeded(seed: int) -> Callable[[Column, Column], Column]:
    return lambda line, i: F.xxhash64(F.lit(seed), i, line)


def line_lists(postings: DataFrame) -> DataFrame:
    """postings with a title and a description, plus list_key: equal for one company's postings with the same title and text."""
    told = postings.where(F.col("title").isNotNull() & F.col("description").isNotNull())
    return told.withColumn("title_key", text_key(F.col("title"))) \
        .withColumn("list_key", F.md5(F.to_json(F.struct("company_link", "title_key", "description"))))


def masked_lists(lists: DataFrame, keep: Column) -> DataFrame:
    """(list_key, masked, keep): each distinct text once for every line, with a 128-bit hash of all it says but that line.

    Texts of one company and title that repeat each other with at most one line
    changed share such a hash.  keep is an aggregate over the postings of a text.
    """
    distinct = lists.groupBy("list_key").agg(
        *[F.any_value(c).alias(c) for c in ("company_link", "title_key", "description")], keep.alias("keep"))
    lines = distinct.withColumn("lines", F.split("description", "\n", -1))
    hashes = lines.withColumns({half: F.transform("lines", _seeded(seed))
                                for seed, half in enumerate(("high", "low"))})
    sums = hashes.withColumns({"all_high": _xor_all(F.col("high")), "all_low": _xor_all(F.col("low"))})
    each = sums.select("list_key", "keep", "all_high", "all_low", F.md5(F.to_json(F.struct(
        "company_link", "title_key", F.size("lines").alias("n")))).alias("of"), F.posexplode(F.arrays_zip("high", "low")).alias("at", "line"))
    masked = F.struct("of", "at", F.col("all_high").bitwiseXOR(F.col("line.high")).alias("high"),
                      F.col("all_low").bitwiseXOR(F.col("line.low")).alias("low"))
    return each.select("list_key", masked.alias("masked"), "keep")


def repeats(postings: DataFrame) -> DataFrame:
    """posting_id of those (posting_id, company_link, title, description, first_date) that repeat an earlier one.

    Of every masked text just the earliest posting is kept, so no two postings are ever paired.
    """
    order = F.struct("first_date", "posting_id")
    lists = line_lists(postings)
    masked = masked_lists(lists, F.min(order))
    earliest = masked.groupBy("masked").agg(F.min("keep").alias("earliest"))
    found = masked.join(earliest, "masked").groupBy("list_key").agg(F.min("earliest").alias("earliest"))
    return lists.join(found, "list_key").where(F.col("earliest") < order).select("posting_id")


def openings(postings: DataFrame) -> DataFrame:
    """(posting_id, opening_id): postings that repeat each other, directly or in steps, share their smallest posting id."""
    lists = line_lists(postings)
    masked = masked_lists(lists, F.min("posting_id"))
    least = masked.groupBy("masked").agg(F.min("list_key").alias("b"))
    groups = connected_components(masked.join(least, "masked").select(F.col("list_key").alias("a"), "b"))
    named = lists.join(groups, F.col("list_key") == F.col("node"), "left") \
        .select("posting_id", F.coalesce("component", "list_key").alias("opening"))
    ids = named.groupBy("opening").agg(F.min("posting_id").alias("opening_id"))
    return postings.select("posting_id").join(named.join(ids, "opening"), "posting_id", "left") \
        .select("posting_id", F.coalesce("opening_id", "posting_id").alias("opening_id"))


def tokens(text: Column) -> Column:
    """Lower-cased tokens of the text, split on (Unicode) white space."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda t: t != "")


def shingles(token_column: str, k: int = 5) -> Column:
    """Distinct 64-bit hashes of the runs of k consecutive tokens of an array column; fewer
    than k tokens make one shingle.  The tokens must be a column of their own: inside the
    lambda an expression would be evaluated again for every run."""
    toks = F.col(token_column)
    starts = F.sequence(F.lit(1), F.greatest(F.size(toks) - (k - 1), F.lit(1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(toks, i, k), " ")))
    return F.array_distinct(runs)


def minhash(shingle_hashes: Column, n_hashes: int) -> Column:
    """array<bigint> MinHash signature: for each seed, the least seeded hash over the shingles."""
    seeds = F.array(*[F.lit(s) for s in range(1, n_hashes + 1)])
    return F.transform(seeds, lambda s: F.array_min(F.transform(shingle_hashes, lambda x: F.xxhash64(x, s))))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


#: Bits of a sketch, in 64-bit words.
SKETCH_WORDS = 8


def sketch(shingle_hashes: Column) -> Column:
    """array<bigint>: each shingle flips one of 64 * SKETCH_WORDS bits."""
    def word(w: Column) -> Column:
        own = F.filter(shingle_hashes, lambda x: F.pmod(x, F.lit(SKETCH_WORDS)) == w)
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda bits, x: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.shiftrightunsigned(x, 32) % 64).cast("int"))))

    return F.transform(F.sequence(F.lit(0), F.lit(SKETCH_WORDS - 1)), word)


def may_be_similar(sketch_a: Column, size_a: Column, sketch_b: Column, size_b: Column, min_similarity: float) -> Column:
    """False only for sets whose Jaccard similarity is below min_similarity.

    Sketches differ in at most as many bits as there are shingles in just one of
    the sets, and that many is (1 - s) / (1 + s) of both sizes at similarity s.
    """
    differing = sum((F.bit_count(sketch_a[w].bitwiseXOR(sketch_b[w])) for w in range(SKETCH_WORDS)), F.lit(0))
    return differing * (1 + min_similarity) <= (size_a + size_b) * (1 - min_similarity) + 1e-6


def similar_pairs(docs: DataFrame, bands: int = 10, rows_per_band: int = 4,
                  min_similarity: float = 0.8) -> DataFrame:
    """(posting_a, posting_b, similarity) for postings whose shingle sets have Jaccard
    similarity >= min_similarity; docs holds (posting_id, description).

    A pair with similarity s becomes a candidate with probability
    1 - (1 - s^rows_per_band)^bands (0.9: above 0.9999; 0.8: about 0.99);
    every candidate's similarity is then computed exactly.
    """
    base = docs.where(F.col("description").isNotNull()) \
        .select("posting_id", tokens(F.col("description")).alias("_tokens")) \
        .select("posting_id", shingles("_tokens").alias("sh"))
    base = base.withColumn("set_key", F.xxhash64(F.array_sort("sh")))
    # One representative per distinct shingle set.
    reps = base.groupBy("set_key").agg(F.any_value("sh").alias("sh"))
    sig = reps.select("set_key", F.size("sh").alias("size"), sketch(F.col("sh")).alias("sketch"),
                      minhash(F.col("sh"), bands * rows_per_band).alias("sig"))
    buckets = sig.select("set_key", "size", "sketch", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("sig", b * rows_per_band + 1, rows_per_band)))).alias("band", "bucket"))
    a = buckets.withColumnsRenamed({"set_key": "key_a", "size": "size_a", "sketch": "sketch_a"})
    b = buckets.withColumnsRenamed({"set_key": "key_b", "size": "size_b", "sketch": "sketch_b"})
    # Unlike texts share buckets in proportion to the square of the table: they go before anything is stored of a pair.
    near = may_be_similar(F.col("sketch_a"), F.col("size_a"), F.col("sketch_b"), F.col("size_b"), min_similarity)
    cand = a.join(b, ["band", "bucket"]).where((F.col("key_a") < F.col("key_b")) & near).select("key_a", "key_b").distinct()
    sets = reps.select("set_key", "sh")
    scored = (cand.join(sets.withColumnRenamed("set_key", "key_a").withColumnRenamed("sh", "sa"), "key_a")
              .join(sets.withColumnRenamed("set_key", "key_b").withColumnRenamed("sh", "sb"), "key_b")
              .select("key_a", "key_b", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
              .where(F.col("similarity") >= min_similarity))
    members = base.select("posting_id", "set_key")
    across = (scored.join(members.withColumnRenamed("set_key", "key_a").withColumnRenamed("posting_id", "pa"), "key_a")
              .join(members.withColumnRenamed("set_key", "key_b").withColumnRenamed("posting_id", "pb"), "key_b")
              .select(F.least("pa", "pb").alias("posting_a"), F.greatest("pa", "pb").alias("posting_b"),
                      "similarity"))
    # Postings with the very same shingle set: similarity 1.
    within = (members.withColumnRenamed("posting_id", "pa")
              .join(members.withColumnRenamed("posting_id", "pb"), "set_key")
              .where(F.col("pa") < F.col("pb"))
              .select(F.col("pa").alias("posting_a"), F.col("pb").alias("posting_b"),
                      F.lit(1.0).alias("similarity")))
    return across.unionByName(within)
