"""Accepting and rejecting URLs by rules, and the rest by character models.

Rules settle the hosts they name.  The URLs so settled teach two variable-order
Markov models, one of accepted and one of rejected URLs.  Any other URL is judged
by how much more likely the second model makes each of its characters; the
border is set on settled URLs that the models have not seen.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.stored import read_corpus, staged

#: (host, path, verdict); a rule also covers subdomains, and the longest that fits wins.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"))
#: Characters before a character that its probability may depend on.
CONTEXT = 4
START = "\n"
#: One in so many settled URLs is kept from the models to set the border.
KEPT_OUT = 5
#: The border is one of these steps of the log-likelihood difference per character.
STEPS_PER_UNIT = 100


def host_of(url: str) -> Column:
    """From the first "://" to the next slash, question mark or hash, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ruled(rules: tuple[tuple[str, str, str], ...], pick: int | None) -> Column:
    """The text (pick None) or verdict (pick 2) of the longest rule that fits host and path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == rule[0]) | F.endswith("host", F.lit(f".{rule[0]}"))) & \
            F.startswith("path", F.lit(rule[1]))
        found = F.when(fits, F.lit(rule[0] + rule[1] if pick is None else rule[pick])).otherwise(found)
    return found


def _windows(urls: DataFrame) -> DataFrame:
    """urls once per character of host and path, with column window: the character after its CONTEXT predecessors."""
    text = F.concat(F.lit(START * CONTEXT), "host", "path")
    spots = F.sequence(F.lit(1), F.length("host") + F.length("path"))
    return urls.where(F.length("host") + F.length("path") > 0).withColumn("text", text) \
        .withColumn("at", F.explode(spots)).withColumn("window", F.substring("text", F.col("at"), F.lit(CONTEXT + 1))) \
        .drop("text", "at")


def _smoothed(count: str, grams: DataFrame) -> Column:
    """Witten-Bell: a context's new characters so far are the weight of the shorter context."""
    seen, new = F.col(f"{count}_context"), F.col(f"{count}_new")
    return F.when(seen == 0, F.col(f"{count}_shorter")) \
        .otherwise((F.col(count) + new * F.col(f"{count}_shorter")) / (seen + new))


def character_weights(settled: DataFrame, urls: DataFrame) -> DataFrame:
    """(window, weight) for all windows of urls: the log ratio of the character's chances when rejected and accepted.

    Counts cover every row of settled (host, path, verdict).
    """
    learned = settled.select("host", "path", (F.col("verdict") == "allow").cast("long").alias("good"),
                             (F.col("verdict") == "block").cast("long").alias("bad"))
    rest = urls.select("host", "path", F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("bad"))
    windows = staged(_windows(learned.unionByName(rest)).groupBy("window")
                     .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "url-windows")
    chances = None
    for size in range(CONTEXT + 1):
        grams = windows.groupBy(F.right("window", F.lit(size + 1)).alias("gram")) \
            .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")) \
            .withColumn("context", F.left("gram", F.lit(size)))
        contexts = grams.groupBy("context").agg(
            F.sum("good").alias("good_context"), F.count_if(F.col("good") > 0).alias("good_new"),
            F.sum("bad").alias("bad_context"), F.count_if(F.col("bad") > 0).alias("bad_new"))
        grams = grams.join(contexts, "context").withColumn("shorter", F.right("gram", F.lit(size)))
        if chances is None:
            uniform = F.lit(1 / 256)
            grams = grams.withColumns({"good_shorter": uniform, "bad_shorter": uniform})
        else:
            grams = grams.join(chances, "shorter")
        chances = staged(grams.select(F.col("gram").alias("shorter"), _smoothed("good", grams).alias("good_shorter"),
                                      _smoothed("bad", grams).alias("bad_shorter")), "url-characters")
    return chances.select(F.col("shorter").alias("window"),
                          F.log(F.col("bad_shorter") / F.col("good_shorter")).alias("weight"))


def _border(scored: DataFrame) -> float | None:
    """The score from which on blocking agrees best with the verdicts, midway to the next lower score that occurs.

    None without both verdicts.
    """
    steps = scored.groupBy(F.floor(F.col("score") * STEPS_PER_UNIT).alias("step")).agg(
        F.count_if(F.col("verdict") == "block").alias("bad"), F.count_if(F.col("verdict") == "allow").alias("good")) \
        .orderBy(F.desc("step")).collect()
    good, bad = sum(s.good for s in steps), sum(s.bad for s in steps)
    if not good or not bad:
        return None
    best, border, caught, lost = -1.0, None, 0, 0
    for s, below in zip(steps, [*steps[1:], steps[-1]], strict=True):
        caught, lost = caught + s.bad, lost + s.good
        if caught / bad - lost / good > best:
            best, border = caught / bad - lost / good, (s.step + below.step + 1) / 2 / STEPS_PER_UNIT
    return border


def judged(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of pages (page_id, url).

    rule is the longest one that fits, else null, and gives the verdict.  Other URLs
    are blocked when score, the log-likelihood difference per character, reaches the
    calibrated border.  A URL without host and path, or rules that settle URLs of one
    kind only, leave it at allow.
    """
    rows = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")) \
        .withColumns({"rule": _ruled(rules, None), "settled": _ruled(rules, 2)})
    urls = staged(rows.groupBy("host", "path").agg(F.first("settled").alias("verdict"), F.count(F.lit(1)).alias("n")),
                  "distinct-urls")
    kept_out = F.pmod(F.xxhash64("host", "path"), F.lit(KEPT_OUT)) == 0
    weights = character_weights(urls.where(F.col("verdict").isNotNull() & ~kept_out), urls)
    scored = staged(_windows(urls).join(weights, "window").groupBy("host", "path", "verdict")
                    .agg(F.avg("weight").alias("score")), "url-scores")
    border = _border(scored.where(kept_out & F.col("verdict").isNotNull()))
    unlike = F.lit(False) if border is None else F.coalesce(F.col("score") >= border, F.lit(False))
    return rows.join(scored.select("host", "path", "score"), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("settled", F.when(unlike, "block").otherwise("allow")).alias("verdict"), "score")


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on the URL of every stored page."""
    return judged(read_corpus(spark, base_dir, "pages"))
