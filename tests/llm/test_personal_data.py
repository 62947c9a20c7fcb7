"""The addresses and numbers in these texts are made up for the test."""

from __future__ import annotations

import random
import re

from jobsight.llm import personal_data
from jobsight.llm.personal_data import KINDS, fit_phone_trees, mask_personal_data, with_personal_data
from tests.llm.conftest import prose

TEXTS = [
    None, "", "é a@b.c%d@e.f x.@.y @@ a@b. _a@b-c.d.e", "1.2.3.4.5.6.7.8 999.1.1.1 00001.2.3.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 and 4111111111111111", "+1 (555) 123-4567. +12 +49.30.1234567 ++1 2345678",
    "a" * 50_000, "1" * 50_000, "漢字 mail 漢@b.c to x@y.zz", prose(3, 200),
]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0


def expected(text: str | None) -> dict[str, list[tuple[int, int]]]:
    text = text or ""
    found = {kind: [] for kind in KINDS}
    found["email"] = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] \
        if "@" in text else []
    found["ip"] = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                   if all(int(p) <= 255 for p in m[0].split("."))] if "." in text else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found["card"].append(m.span())
    found["phone"] = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                      if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def test_formats_equal_python_regex(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in with_personal_data(documents, None).collect():
        want = expected(TEXTS[row.document.doc_id])
        assert {kind: [(s.start, s.end) for s in row[kind]] for kind in KINDS} == want


def test_masks_spans_and_keeps_the_rest(spark):
    rows = [(1, "call 555 123 4567 or a@b.cc now", 31, "k"), (2, None, None, None), (3, "nothing", 7, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, content string")
    masked = {r.doc_id: r for r in mask_personal_data(documents, "true").collect()}
    assert tuple(masked[1]) == (1, "call [phone] or [email] now", 27, "k")
    assert tuple(masked[2]) == rows[1] and tuple(masked[3]) == rows[2]


def test_many_numbers_take_time_in_proportion(spark):
    rng = random.Random(4)
    kinds = ["12 345", "10.0.0.{}", "+49 30 1234{}", "555-1{}-4567", "a{}@b.example", "é", "4111 1111 1111 1111;"]
    text = " x ".join(rng.choice(kinds).format(rng.randint(100, 255)) for _ in range(200_000))
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = with_personal_data(documents, "true").first()
    want = expected(text)
    assert {kind: [(s.start, s.end) for s in row[kind]] for kind in KINDS} == want
    assert len(row.more) == text.count("555-1") and {text[s.start:s.end][:5] for s in row.more} == {"555-1"}
    marks = sorted((*span, f"[{kind}]") for kind in KINDS for span in want[kind])
    marks = sorted(marks + [(s.start, s.end, "[phone]") for s in row.more])
    parts, at = [], 0
    for start, end, mark in marks:
        parts += [text[at:start], mark] if start >= at else []
        at = max(at, end)
    assert mask_personal_data(documents, "true").first().text == "".join(parts) + text[at:]


def test_trees_find_phone_numbers_without_prefix(spark):
    rows = []
    for i in range(120):
        rows.append((i, f"{prose(i, 5)} call +1 (555) {100 + i}-{4000 + i} {prose(i, 4)}"))
        rows.append((i, f"{prose(i, 6)} at 10.{i}.3.{i} {prose(i, 4)} 4111 1111 1111 1111"))
    rule = fit_phone_trees(spark.createDataFrame(rows, "doc_id long, text string"))
    asked = spark.createDataFrame([(1, "please call 1 (555) 321-4567 soon")], "doc_id long, text string")
    assert [s.value for s in with_personal_data(asked, rule).first().more] == ["1 (555) 321-4567"]


def test_ordinary_numbers_are_no_phones(spark):
    rows = []
    for i in range(120):
        phone = (f"+1-{200 + i}-555-{4000 + i}", f"+4930{1234567 + i}", f"+44 20 {7946 + i} {1000 + i}")[i % 3]
        rows.append((i, f"{prose(i, 5)} {"call " * (i % 2)}{phone} or 10.{i}.3.{i} {prose(i, 4)} 4111 1111 1111 1111"))
    rule = fit_phone_trees(spark.createDataFrame(rows, "doc_id long, text string"))
    ordinary = ["on 2024-01-15 we", "from 15.01.2024 on", "order no. 555-321-4567", "about 12345678 people", "in 1999-2004 it"]
    asked = spark.createDataFrame([*enumerate(ordinary), (9, "please call 1-555-321-4567 soon")], "doc_id long, text string")
    found = {r.document.doc_id: [s.value for s in r.more] for r in with_personal_data(asked, rule).collect()}
    assert found == {i: [] for i in range(len(ordinary))} | {9: ["1-555-321-4567"]}


def test_fitted_part_is_bounded_with_copies(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "MAX_FITTED", 300)
    copies = spark.range(3000).selectExpr("id as doc_id", "'the same text' as text")
    assert 200 < personal_data._fitted_part(copies).count() < 400


def test_no_examples_no_rule(spark, no_documents):
    assert fit_phone_trees(no_documents) is None
    assert mask_personal_data(no_documents, None).count() == 0
