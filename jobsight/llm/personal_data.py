"""Finding and masking personal data: fixed formats, plus candidates judged by boosted trees.

E-mail addresses, IP addresses, payment cards and international phone numbers are
found by their format.  Wider patterns then propose further spans (phone numbers
written without a country prefix), and gradient-boosted trees decide on them by
their format and the words before them.  The trees learn from the spans whose
kind the fixed formats settle, and from ordinary numbers: dates, ranges of years, and
digits without any sign of a phone number.  Everything runs as column expressions: the fitted
trees become one SQL expression over the candidates of a row, so no document is
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.stored import read_corpus, sampled, staged

KINDS = ("email", "ip", "card", "phone")
# An address starts where its run of characters does, or where the last match ended inside the run;
# saying so keeps long runs without "@" from being tried at every character.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Seven to fifteen digits in groups, not part of a longer number or word.
NUMBER = r"(?<![0-9A-Za-z+.,-])[(]?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![0-9A-Za-z])"
CONTACT_WORDS = r"(?i)(tel|phone|call|fax|mobil|cell|contact|whatsapp|sms)[^0-9A-Za-z]*$"
#: Dates and ranges of years, and the words before other numbers that aren't phone numbers.
DATE = (r"^[(]?(?:(?:19|20)[0-9]{2}([-. ])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-. ])[0-9]{1,2}\2(?:19|20)[0-9]{2}"
        r"|(?:19|20)[0-9]{2} ?- ?(?:19|20)[0-9]{2})(?![0-9])")
COUNTED_WORDS = (r"(?i)(?<![a-z])(order|invoice|number|no|nr|id|isbn|issn|ref|reference|account|article|case|ticket|serial|item)"
                 r"[^0-9A-Za-z]*$")
#: Documents that the trees are fitted on; of more, about so many are taken by a hash of their id and text.
MAX_FITTED = 20_000
#: Share of accepted candidates that must be right on spans kept out of the fit.
PRECISION = 0.95


#: Growing an array copies it, so long lists are built in runs of this length.
RUN = 256
#: Behind the end of any text.
END = 2 ** 31 - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body of a value that is computed once, however often body names it."""
    return F.transform(F.array(value), body)[0]


def _runs(values: Column) -> Column:
    """values cut into arrays of at most RUN."""
    return _let(values, lambda all_values: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_values) - 1) / RUN).cast("int")),
        lambda i: F.slice(all_values, i * RUN + 1, RUN)))


def _before(numbers: Column, merge: Callable[[Column, Column], Column], start: int) -> Column:
    """For every number what merge makes of start and all numbers before it; numbers isn't empty."""
    steps = lambda values: F.aggregate(values, F.array(F.lit(start)), lambda done, x: F.array_append(
        done, merge(F.element_at(done, -1), x)))
    return _let(F.transform(_runs(numbers), steps), lambda runs: F.flatten(F.zip_with(
        runs, F.slice(steps(F.transform(runs, lambda run: F.element_at(run, -1))), 1, F.size(runs)),
        lambda run, before: F.transform(F.slice(run, 1, F.size(run) - 1), lambda x: merge(before, x)))))


def _located(text: str, pattern: str, found: str) -> Column:
    """The matches in column found with their places: array<struct<start, end, value, before>>, end exclusive."""
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), F.length(value).alias("length"), value.alias("value"),
        F.right(gap, F.lit(24)).alias("before")))
    ends = lambda steps: _before(F.transform(steps, lambda x: x["gap"] + x["length"]), lambda a, b: a + b, 0)
    places = _let(steps, lambda steps: F.zip_with(steps, ends(steps), lambda x, at: F.struct(
        (at + x["gap"]).alias("start"), (at + x["gap"] + x["length"]).alias("end"), x["value"].alias("value"),
        x["before"].alias("before"))))
    return F.when(F.size(found) > 0, places).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,before:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled, with nine taken off above nine; the sum ends in zero."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    digits = _digits(value)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15)


def _valid_spans(kind: str) -> Column:
    return F.filter(kind, lambda span: _valid(kind, span["value"]))


def with_spans(documents: DataFrame) -> DataFrame:
    """documents (any columns, with content for the text) plus one array of spans per kind, and column number."""
    patterns = FORMATS | {"number": NUMBER}
    has = {"email": F.contains("content", F.lit("@")), "phone": F.contains("content", F.lit("+"))}
    found = documents.withColumns({
        f"{kind}_values": F.when(has.get(kind, F.lit(True)), F.regexp_extract_all("content", F.lit(p), F.lit(0)))
        .otherwise(F.array().cast("array<string>")) for kind, p in patterns.items()})
    placed = found.withColumns({kind: _located("content", p, f"{kind}_values") for kind, p in patterns.items()})
    return placed.withColumns({kind: _valid_spans(kind) for kind in KINDS}) \
        .drop(*(f"{kind}_values" for kind in patterns))


def _features(span: Column) -> Column:
    """Format and context of a span as numbers."""
    value = F.regexp_replace(span["value"], r"^\+", "")
    digits = F.length(_digits(value))
    count = lambda sign: F.length(value) - F.length(F.replace(value, F.lit(sign), F.lit("")))
    longest = F.array_max(F.transform(F.split(value, "[^0-9]+"), F.length))
    return F.array(*(x.cast("double") for x in (
        digits, longest, count(" "), count("("), count("."), count("-"), F.length(value) - digits,
        span["before"].rlike(CONTACT_WORDS), span["before"].rlike(r"[$€£#=/]\s*$"))))


def _ordinary(span: Column) -> Column:
    """Whether a number is a date, or counts something by the words before it."""
    calls = span["before"].rlike(CONTACT_WORDS.replace("[^0-9A-Za-z]*$", ""))
    return span["value"].rlike(DATE) | span["before"].rlike(COUNTED_WORDS) & ~calls


def _plain_numbers(phone: Column) -> Column:
    """A phone number's digits as a number without signs and as a date, so that there are as many examples as phones."""
    digits = _digits(phone["value"])
    return F.array(*(F.struct(value.alias("value"), F.lit("").alias("before")) for value in (
        digits, F.regexp_replace(digits, "^(..)(..)(..).*", "20$1-$2-$3"))))


def _free(spans: Column, others: Column) -> Column:
    """The spans, of which there are some, that overlap none of the others."""
    sides = lambda spans, free: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(free).alias("free"), s["value"].alias("value"), s["before"].alias("before")))
    # In order of their starts, a span is free when all others before it have ended and the next one starts after it.
    latest = lambda spans: _before(F.transform(spans, lambda s: F.when(s["free"], 0).otherwise(s["end"])), F.greatest, 0)
    next_start = lambda spans: F.reverse(_before(F.reverse(F.transform(
        spans, lambda s: F.when(s["free"], END).otherwise(s["start"]))), F.least, END))
    judged = _let(F.array_sort(F.concat(sides(spans, True), sides(others, False))), lambda spans: F.zip_with(
        spans, F.arrays_zip(latest(spans).alias("latest"), next_start(spans).alias("next")),
        lambda s, around: F.when(s["free"] & (around["latest"] <= s["start"]) & (around["next"] >= s["end"]), F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before")))))
    return F.array_compact(judged)


def _tree_sql(node) -> str:
    """A fitted tree as nested CASE expressions over the feature array f."""
    if node.numDescendants() == 0:
        return repr(node.prediction())
    split = node.split()
    return (f"CASE WHEN f[{split.featureIndex()}] <= {split.threshold()!r} THEN {_tree_sql(node.leftChild())} "
            f"ELSE {_tree_sql(node.rightChild())} END")


def _fitted_part(documents: DataFrame) -> DataFrame:
    """About MAX_FITTED documents; copies of a text are taken one by one, not all or none."""
    return sampled(documents, MAX_FITTED, documents.count(), "doc_id", "text")


def fit_phone_trees(documents: DataFrame) -> str | None:
    """SQL condition on a feature array f under which a number is a phone number; None without examples of both kinds."""
    spans = with_spans(_fitted_part(documents).select(F.col("text").alias("content")))
    examples = lambda spans: F.transform(spans, lambda s: F.struct(s["value"].alias("value"), s["before"].alias("before")))
    numbers = F.filter(F.when(F.size("number") > 0, _free(F.col("number"), F.col("phone"))).otherwise(F.col("number")), _ordinary)
    others = F.concat(examples("card"), examples("ip"), examples(numbers), F.flatten(F.transform("phone", _plain_numbers)))
    settled = F.concat(
        F.transform("phone", lambda s: F.struct(_features(s).alias("f"), F.lit(1.0).alias("label"))),
        F.transform(others, lambda s: F.struct(_features(s).alias("f"), F.lit(0.0).alias("label"))))
    rows = staged(spans.select(F.explode(settled).alias("x")).select("x.f", "x.label", F.pmod(
        F.xxhash64("x.f", F.monotonically_increasing_id()), F.lit(4)).alias("fold")), "settled-spans").coalesce(1)
    fitted, kept = rows.where("fold > 0"), rows.where("fold = 0")
    if fitted.select("label").distinct().count() < 2 or kept.where("label = 1").isEmpty():
        return None
    trees = GBTClassifier(featuresCol="inputs", maxIter=6, maxDepth=3, seed=1) \
        .fit(fitted.withColumn("inputs", array_to_vector("f")))
    scored = trees.transform(kept.withColumn("inputs", array_to_vector("f"))) \
        .groupBy(F.floor(vector_to_array("probability")[1] * 100).alias("step")) \
        .agg(F.sum("label").alias("hits"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("step")).collect()
    threshold, hits, n = None, 0, 0
    for step in scored:
        hits, n = hits + step.hits, n + step.n
        if hits >= PRECISION * n:
            threshold = step.step / 100
    if threshold is None:
        return None
    margin = " + ".join(f"{w!r} * ({_tree_sql(t._java_obj.rootNode())})"
                        for w, t in zip(trees.treeWeights, trees.trees, strict=True))
    return f"1 / (1 + exp(-2 * ({margin}))) >= {threshold!r}"


def with_personal_data(documents: DataFrame, phone_rule: str | None) -> DataFrame:
    """(document, content, email, ip, card, phone, more): the row as one struct, its text and the spans of each kind.

    more holds the phone numbers that only the trees find.  A null text is empty.
    """
    spans = with_spans(documents.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("content")))
    if phone_rule is None:
        return spans.withColumn("more", F.slice("number", 1, 0)).drop("number")
    fixed = F.concat(*KINDS)
    free = spans.withColumn("number", F.when(
        F.size("number") > 0, F.filter(_free(F.col("number"), fixed), lambda s: ~_ordinary(s))).otherwise(F.col("number")))
    judged = free.withColumn("judged", F.transform("number", lambda s: F.struct(s.alias("span"), _features(s).alias("f"))))
    rule = phone_rule.replace("f[", "x.f[")
    return judged.withColumn("more", F.expr(f"transform(filter(judged, x -> {rule}), x -> x.span)")) \
        .drop("number", "judged")


def _listed(kind: str, spans: str) -> Column:
    return F.transform(spans, lambda s: F.concat(F.lit(f"{kind}:"), s["start"], F.lit(":"), s["end"]))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every stored document."""
    documents = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    found = with_personal_data(documents, fit_phone_trees(documents))
    phones = F.array_sort(F.concat("phone", "more"))
    fixed = F.concat(*(_listed(kind, kind) for kind in KINDS))
    return found.withColumn("phones", phones).select(
        "document.doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join(fixed, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*(_listed(k, k) for k in KINDS[:3]), _listed("phone", "phones")), ",").alias("spans"))


def _marks(kind: str, spans: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind}]").alias("mark")))


def _masked(content: str, marks: str) -> Column:
    """content with the marks put in place of their spans; marks are in order, not empty, and may overlap."""
    placed = F.zip_with(marks, _before(F.transform(marks, lambda s: s["end"]), F.greatest, 0), lambda s, at: F.struct(
        at.alias("at"), s["start"].alias("start"), F.greatest(at, s["end"]).alias("end"), s["mark"].alias("mark")))

    def run_text(run: Column) -> Column:
        # Looking up a place takes time in proportion to it, so each run gets its own part of the text.
        first = run[0]["at"]
        part = F.substring(content, first + 1, F.element_at(run, -1)["end"] - first)
        return _let(part, lambda part: F.array_join(F.transform(run, lambda s: F.when(s["start"] >= s["at"], F.concat(
            F.substring(part, s["at"] - first + 1, s["start"] - s["at"]), s["mark"])).otherwise("")), ""))

    last = F.array_max(F.transform(marks, lambda s: s["end"]))
    return F.concat(F.array_join(F.transform(_runs(placed), run_text), ""), F.substring(content, last + 1, F.length(content)))


def mask_personal_data(documents: DataFrame, phone_rule: str | None) -> DataFrame:
    """documents with every span replaced by its kind in brackets; n_chars, where present, is counted anew."""
    found = with_personal_data(documents, phone_rule)
    marked = F.array_sort(F.concat(*(_marks(k, k) for k in KINDS), _marks("phone", "more")))
    masked = found.withColumn("marked", marked).withColumn(
        "masked", F.when(F.size("marked") > 0, _masked("content", "marked")).otherwise(F.col("document.text")))
    changed = {"text": F.col("masked"), "n_chars": F.when(F.size("marked") > 0, F.length("masked").cast("long"))
               .otherwise(F.col("document.n_chars")) if "n_chars" in documents.columns else None}
    return masked.select(*(changed[c].alias(c) if c in changed else F.col("document")[c].alias(c)
                           for c in documents.columns))
