"""Personal data against plain regular expressions. All addresses and numbers here are made up for the test."""

import hashlib
import re

from paysift.llm.personal import KINDS, document_personal_data, personal_data, without_personal_data
from paysift.sources.tables import table

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def good(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [int(d) * (k % 2 + 1) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), k, kind, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(FORMS[kind], text or "") if good(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


TEXTS = [None, "", "é😀 a.b@c.de, x@y, a@b.cd%x@y.z a@b..c q@w.e.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4 1.2.3 9.9.9.9999999999999999999999999999999999999999999",
         "4111 1111 1111 1111 4111-1111-1111-1111  4111  1111 4111111111111111 - 41111111111111112", "+1 (017) 555-7713. ++49 30 123456789 +1 2 +12345678901234567",
         "12 " * 9000, "7" * 50_000, "a." * 30_000 + "@", "a@b" + ".c" * 20_000, "+1 " + "( " * 9000, "4111 1111 1111 1111+1 234 567 890@b.co"]


def test_known_forms(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.known] for r in personal_data(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_new_identifiers_from_context(spark):
    texts = [f"w{i % 7} please ring me +1 (202) 555-0{i:03d} today" for i in range(60)]
    texts += ["ab please ring me 555-0199 x", "order number 555-0198 x", "please ring me never"]
    texts += [f"order number 77{i:04d} x" for i in range(20)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data(docs).collect()}
    at = texts[60].index("555")
    assert got[60] == [("phone", at, at + 8)] and not any(got[i] for i in range(61, len(texts)))
    clean = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert clean[60] == "ab please ring me [phone] x" and clean[61] == texts[61] and clean[0] == "w0 please ring me [phone] today"


def test_contexts_with_digits_and_lists(spark):
    texts = [f"please ring me +1 (202) 555-0{i:03d} or +1 (202) 555-1{i:03d}, line 2 number +1 (202) 555-2{i:03d}" for i in range(30)]
    texts += ["please ring me 555-0199 or 555-0198 x", "line 2 number 555-0197", "line 2 letter 555-0196"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    clean = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert [clean[i] for i in (30, 31, 32)] == ["please ring me [phone] or [phone] x", "line 2 number [phone]", texts[32]]


def test_whole_table(spark, small):
    rows = {r.doc_id: r.text for r in table(spark, small, "documents").collect()}
    got = document_personal_data(spark, small).collect()
    assert len(got) == len(rows)
    for r in got:
        want = plain(rows[r.doc_id])
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in want) for k in KINDS]
        joined = ["%s:%d:%d" % s for s in want]
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(filter(None, r.spans.split(",")))


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
