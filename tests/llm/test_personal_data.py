"""Personal data spans. All people, numbers and addresses are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corrflow.llm import personal_data, queries

# Plain patterns and checks, as a slow model of the base kinds.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 13 <= len(d) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
}


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in PLAIN.items() for m in re.finditer(pattern, text)
            if valid(m.group(), re.sub("[^0-9]", "", m.group()))]


def found_spans(text):
    return [(s["kind"], s["start"], s["end"]) for s in personal_data.spans_of(text)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*"a_@.-+ ()07é%", "255", "256", "4012888888881881", "a@b.c", "1.2.3.4", "+1 (888) 555", "0000000"]), max_size=30).map("".join))
def test_base_spans_equal_the_plain_patterns(text):
    assert [s for s in found_spans(text) if s[0] in PLAIN] == plain_spans(text)


@pytest.mark.parametrize("text, kinds", [
    ("IBAN GB82 WEST 1234 5698 7654 32 AND MORE", ["iban"]), ("GB82WEST12345698765432", ["iban"]), ("GB83 WEST 1234 5698 7654 32", []),
    ("call 555 010 4242 now", ["local_phone"]), ("take 555 010 4242 now", []), ("her SSN is 123-45-6789", ["social_security"]), ("part 123-45-6789", []),
    ("call +1 (888) 555-0142", ["phone"]),
])
def test_further_kinds_need_a_check_or_a_word_nearby(text, kinds):
    assert [s["kind"] for s in personal_data.spans_of(text)] == kinds


def test_words_nearby_move_the_score():
    score = {text: personal_data.spans_of(text)[0]["score"] for text in ("at 10.0.0.1", "server 10.0.0.1", "version 10.0.0.1")}
    assert score == {"at 10.0.0.1": 0.7, "server 10.0.0.1": 0.9, "version 10.0.0.1": 0.5}


def test_masking_keeps_all_other_text(make_docs):
    texts = [None, "", "é a.b@c.de, 4012888888881881.", "+1 888 555 0142 a@b.c a@b.c", "nothing"]
    docs = make_docs([*enumerate(texts), (2, texts[2])], ", spans int, found int")
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    got = {r.doc_id: r.text for r in masked.collect()}
    assert got == {0: None, 1: "", 2: "é [email], [card].", 3: "[phone] [email] [email]", 4: "nothing"} and masked.count() == 6
    spans = docs.select(personal_data.personal_spans(F.col("text")).alias("s")).filter(F.size("s") > 0)
    assert spans.count() == 3 and personal_data.mask_personal_data(make_docs([])).collect() == []


@pytest.mark.parametrize("unit", ["1", "a", "a@", "+1(", "1.1.", "1-", "GB82 ", "@a"])
def test_long_texts_take_time_in_proportion(unit):
    personal_data.spans_of(unit * (1_000_000 // len(unit)))


def test_table_query_equals_the_plain_patterns(spark, data_dir):
    got = {r.doc_id: r for r in queries.documents_personal_data(spark, f"{data_dir}/odd").collect()}
    for doc in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect():
        row, spans = got[doc.doc_id], plain_spans(doc.text or "")
        assert [row[f"n_{kind}"] for kind in PLAIN] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        digest = ",".join(":".join(map(str, s)) for s in spans)
        assert row.base_sha256 == hashlib.sha256(digest.encode()).hexdigest() and row.spans.startswith(digest)
