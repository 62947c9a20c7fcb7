"""Raw posting records to typed clean postings.

One shuffle: the choice of the latest crawl per posting and day.  Everything
else is a per-row projection of built-in expressions; the exchange rates and
vocabularies are small parameter tables, read once and turned into literals of
the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.ids import posting_id
from jobsight.functions.salary import rate_lookup, salary_band, salary_bounds, salary_mid, salary_vnd
from jobsight.functions.tagging import DESIGN_PATTERN, FRAMEWORK, KNOWLEDGE, LANGUAGE, tag_terms, vocabularies
from jobsight.functions.text import split_part
from jobsight.functions.times import parse_crawl_time, resolve_updated

PARTITION_KEYS = ["source", "job_category", "year", "month", "day"]
DAY_KEY = PARTITION_KEYS + ["posting_id"]

# U+00B7 MIDDLE DOT separates the parts of location and company lines.
DOT = "·"

CLEAN_COLUMNS = [
    "posting_id", "title", "last_updated", "created_time", "skills", "requirement", "hirer",
    "company_link", "company_location", "category", "min_salary", "max_salary", "currency",
    "salary_vnd", "salary_range", "location", "work_type", "work_time_type", "company_name",
    "framework", "language", "source", "job_category", "year", "month", "day",
]

RAW_COLUMNS = [
    "link", "title", "salary", "location", "last_updated", "created_time", "skills", "requirement",
    "hirer", "company", "company_link", "company_location", "category", "description",
    "source", "job_category", "year", "month", "day",
]


def with_posting_id(raw: DataFrame) -> DataFrame:
    """Adds posting_id, unless it is there, and drops records without one."""
    if "posting_id" in raw.columns:
        return raw.where(F.col("posting_id").isNotNull())
    return raw.withColumn("posting_id", posting_id(F.col("link"))).where(F.col("posting_id").isNotNull())


# Fields that break remaining ties between crawls of one posting, day and time with the
# same link, so the choice never depends on the order rows arrive in.  The description
# takes part through its digest, so the text itself never has to cross a shuffle.
TIE_BREAKERS = ["title", "location", "last_updated", "hirer", "company", "company_link", "company_location"]
DESCRIPTION_DIGEST = "_description_md5"
DAILY_ORDER = "_daily_order"


def latest_first(crawl_time: Column, columns: list[str] | None = None) -> list[Column]:
    """Order of crawls within one posting and day: latest parsed time first, then smaller link,
    then the first salary line, the other text fields and the description digest."""
    cols = TIE_BREAKERS if columns is None else [c for c in TIE_BREAKERS if c in columns]
    order = [crawl_time.desc_nulls_last(), F.col("link").asc()]
    if columns is None or "salary" in columns:
        order.append(F.get(F.col("salary"), 0).asc_nulls_first())
    order += [F.col(c).asc_nulls_first() for c in cols]
    if columns is None or DESCRIPTION_DIGEST in columns:
        order.append(F.col(DESCRIPTION_DIGEST).asc_nulls_first())
    return order


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds of a timestamp_ntz since 1970-01-01, independent of the session time zone."""
    minutes = (F.unix_date(ts.cast("date")) * F.lit(24).cast("bigint") + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def daily_order_key(crawl_time: Column, with_digest: bool = True) -> Column:
    """The order of latest_first as one struct whose smallest value wins (struct fields compare
    in order, NULL first), so it can be stored with a row and compared again later.

    Without the digest, crawls that tie on every other field are interchangeable
    for every column but the description and its tags, so jobs that use neither
    leave it out and never read the description."""
    digest = [F.col(DESCRIPTION_DIGEST)] if with_digest else []
    return F.struct(crawl_time.isNull().alias("no_time"), (-micros_since_epoch(crawl_time)).alias("age"),
                    F.col("link"), F.get(F.col("salary"), 0).alias("salary_line"),
                    *[F.col(c) for c in TIE_BREAKERS], *digest)


def currency_rates(rates: DataFrame) -> dict[str, float]:
    """The exchange rates, a parameter table with a row per currency, as a dict; it becomes a literal map in the plan."""
    rows = rates.select("currency", "vnd_rate").collect()
    return {r.currency: r.vnd_rate for r in rows if r.currency is not None and r.vnd_rate is not None}


# Tag lists of every vocabulary subject, as the tag jobs name them.
ALL_TAG_COLUMNS = {FRAMEWORK: "frameworks", LANGUAGE: "languages", KNOWLEDGE: "knowledge",
                   DESIGN_PATTERN: "design_patterns"}


def clean_candidates(raw: DataFrame, rates: dict[str, float], vocab: dict[str, list[str]],
                     keep_description: bool = False, tags: bool = True) -> DataFrame:
    """Every raw record with a posting id as a clean row, plus its daily order key (DAILY_ORDER).

    Purely per-row: no shuffle.  The batch clean and the streaming clean both
    choose among these rows with choose_daily.  Two projections in all, so the
    plan stays small to analyse.  tags=False leaves out the framework and
    language lists (and with them every read of the description), for jobs
    that need neither.
    """
    subjects = (FRAMEWORK, LANGUAGE) if tags else ()
    found = [tag_terms(F.col("description"), {s: vocab.get(s, []) for s in subjects}).alias("_tags")] if tags else []
    with_digest = tags or keep_description
    digest = [F.md5(F.col("description")).alias(DESCRIPTION_DIGEST)] if with_digest else []
    rows = with_posting_id(raw.select(*RAW_COLUMNS, *[c for c in raw.columns if c == "posting_id"])).select(
        "*", *found, *digest,
        parse_crawl_time(F.col("created_time")).alias("_crawl_time"),
        salary_bounds(F.get(F.col("salary"), 0)).alias("_pay"))
    pay = F.col("_pay")
    vnd = salary_vnd(salary_mid(pay["min_salary"], pay["max_salary"]), rate_lookup(rates, pay["currency"]))
    computed = {
        "min_salary": pay["min_salary"], "max_salary": pay["max_salary"], "currency": pay["currency"],
        "salary_vnd": vnd, "salary_range": salary_band(vnd),
        "location": split_part(F.col("location"), DOT, 0),
        "work_type": split_part(F.col("location"), DOT, 1),
        "work_time_type": split_part(F.col("location"), DOT, 2),
        "company_name": split_part(F.col("company"), DOT, 1),
        "created_time": F.col("_crawl_time"),
        "last_updated": resolve_updated(F.col("last_updated"), F.col("_crawl_time")),
    }
    computed.update({subject: F.col("_tags")[subject] for subject in subjects})
    columns = [c for c in CLEAN_COLUMNS if tags or c not in (FRAMEWORK, LANGUAGE)]
    columns += ["description"] if keep_description else []
    return rows.select(*[computed.get(c, F.col(c)).alias(c) for c in columns],
                       daily_order_key(F.col("_crawl_time"), with_digest).alias(DAILY_ORDER))


#: Records of one source, category and day that are cleaned and written together.  A task gets
#: several such parts, so that a few large days don't meet in one task.
DAY_PART_ROWS = 10_000


def gathered(raw: DataFrame, keys: list[str], portions: int | None = None) -> DataFrame:
    """Raw records with their posting_id, those with equal keys in one partition.

    The choice among them then needs no other shuffle.  With portions that grow with
    the table, what a task sorts doesn't; without them the session's setting holds.
    """
    return with_posting_id(raw.select(*RAW_COLUMNS)).repartition(*([portions] if portions else []), *keys)


def gathered_by_day(raw: DataFrame, portions: int | None = None) -> DataFrame:
    """Like gathered, for rows that are written by PARTITION_KEYS: each day lies in one partition.

    Larger days are cut into several by a hash of the posting id, named by the column _part.
    """
    sizes = raw.groupBy(*[F.col(k).alias(f"_{k}") for k in PARTITION_KEYS]).agg(
        F.ceil(F.count(F.lit(1)) / DAY_PART_ROWS).alias("_parts"))
    rows = with_posting_id(raw.select(*RAW_COLUMNS)).join(
        F.broadcast(sizes), [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in PARTITION_KEYS])
    return rows.withColumn("_part", F.pmod(F.xxhash64("posting_id"), F.col("_parts"))) \
        .select(*RAW_COLUMNS, "posting_id", "_part").repartition(*([portions] if portions else []), *PARTITION_KEYS, "_part")


def latest_crawls(raw: DataFrame, keys: list[str], with_digest: bool) -> DataFrame:
    """The latest raw record of each key, chosen before anything but its crawl time is parsed.

    Equal crawl times go by source, category, run date and then latest_first, which
    is the order of the clean rows too.  with_digest as in daily_order_key.
    """
    rows = raw.withColumn("_crawl_time", parse_crawl_time(F.col("created_time")))
    known = ["salary", *TIE_BREAKERS]
    if with_digest:
        rows, known = rows.withColumn(DESCRIPTION_DIGEST, F.md5(F.col("description"))), [*known, DESCRIPTION_DIGEST]
    newest, *ties = latest_first(F.col("_crawl_time"), known)
    w = Window.partitionBy(*keys).orderBy(newest, *PARTITION_KEYS, *ties)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*raw.columns)


def choose_daily(candidates: DataFrame) -> DataFrame:
    """Keeps the row with the smallest DAILY_ORDER per source, job category, run date and posting.

    Spark keeps the first row of each key in every map task already, so repeated crawls don't cross the shuffle.
    """
    w = Window.partitionBy(*DAY_KEY).orderBy(F.col(DAILY_ORDER))
    return candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_tags(rows: DataFrame, vocab: dict[str, list[str]], subjects: tuple[str, ...]) -> DataFrame:
    """rows plus the tag list of each subject found in their description (named as in ALL_TAG_COLUMNS)."""
    tagged = rows.withColumn("_tags", tag_terms(F.col("description"), {s: vocab.get(s, []) for s in subjects}))
    return tagged.withColumns({ALL_TAG_COLUMNS[s]: F.col("_tags")[s] for s in subjects}).drop("_tags")


def clean_rows(raw: DataFrame, rates: DataFrame, vocab_terms: DataFrame, keep_description: bool = False,
               tags: bool = True, portions: int | None = None, by_day: bool = False) -> DataFrame:
    """Typed clean postings, one per posting, crawl and day (see CLEAN_COLUMNS).

    One shuffle of the raw records spreads the work over portions tasks and brings each
    day's crawls of a posting together; only the columns in use cross it.  Only chosen
    crawls are parsed and tagged; tags=False leaves out framework and language.  With
    by_day the rows lie together by PARTITION_KEYS, ready to be written that way.
    """
    near = gathered_by_day(raw, portions) if by_day else gathered(raw, DAY_KEY, portions)
    chosen = latest_crawls(near, [*DAY_KEY, *(["_part"] if by_day else [])], keep_description or tags)
    rows = clean_candidates(chosen, currency_rates(rates), {}, keep_description=keep_description or tags,
                            tags=False).drop(DAILY_ORDER)
    if not tags:
        return rows
    vocab, subjects = vocabularies(vocab_terms), (FRAMEWORK, LANGUAGE)
    found = rows.withColumn("_tags", tag_terms(F.col("description"), {s: vocab.get(s, []) for s in subjects}))
    return found.select(*[F.col("_tags")[c].alias(c) if c in subjects else F.col(c)
                          for c in CLEAN_COLUMNS + ["description"] * keep_description])
