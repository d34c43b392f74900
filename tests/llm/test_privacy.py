"""Personal data by the plain definitions of its forms, and words that disclose it."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from fraudlens.llm import privacy

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

#: Made up: no address, number or card here belongs to anyone.
TEXTS = ["a@b.c_d@e.f g@h", "x 1.2.3.4.5.6.7.8 300.1.2.3.4.5.6 0001.02.3.255", "4111 1111 1111 1111, 4111-1111-1111-1111-1 4111111111111111",
         "+1 (988) 555-2485 +44 20 7946 0958. ++1 23 4567890 +1 2", "é😀 me@x.org 😀 a.b@c-d.e.f.. @x.y", "1.2.3.4@5.6.7.8 " + "9" * 3000,
         "4111  1111 1111 1111 -4111 1111 1111 1111-", None, "", "a@b@c.d e@f.g@h.i", "%@a.b", "1234.1.1.1.1.1.1", "1 4111 1111 1111 1111",
         "word " * 20_000 + "me@x.org"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain(text: str | None) -> dict[str, list[tuple[int, int]]]:
    def counts(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    return {kind: [m.span() for m in re.finditer(form, text or "") if counts(kind, m[0])] for kind, form in FORMS.items()}


def test_spans_match_the_plain_definitions(spark):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)], "doc_id long, text string, email_spans string")
    for found in (privacy.find_personal_data(docs), privacy.sanitise(docs)):
        rows = found.collect()
        assert len(rows) == len(TEXTS)
        for row in rows:
            got = {kind: [(s["start"], s["end"]) for s in row[f"{kind}_spans"]] for kind in FORMS}
            assert got == plain(TEXTS[row["doc_id"]])


def test_disclosing_words_go_and_clean_texts_stay(spark):
    # Made up: Zebulon is never named without this number, and Quentin mostly with it; desk, call and thanks are common words.
    rows = [(n, f"call Zebulon or Quentin at +1 (988) 555-2410 or the desk {chr(97 + n) * 4}, thanks") for n in range(12)]
    rows += [(100 + n, "the desk or call thanks") for n in range(400)] + [(600, "Quentin"), (601, None), (602, "")]
    docs = spark.createDataFrame([(*r, "en", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, n_chars long")
    kept = privacy.replace_personal_data(docs)
    assert kept.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts[0] == "call  or [TERM] at [PHONE] or the desk aaaa, thanks"
    assert all(texts[n] == t for n, t in rows if n >= 100)


def test_words_far_from_an_entity_or_in_a_repeated_passage_disclose_it(spark):
    # Made up: neither these people nor their address and number exist.
    filler = "the desk or call thanks " * 20
    passage = f"{filler}ask Quillon at +1 (988) 555-2411 {filler}"
    rows = [(n, f"Zebulon {filler}zebulon@desk.example") for n in range(12)] + [(20 + n, passage) for n in range(12)]
    rows += [(100 + n, "ask at the desk or call thanks") for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in privacy.replace_personal_data(docs.union(docs)).collect()}
    assert texts[0] == f" {filler}[EMAIL]"
    assert texts[20] == f"{filler}ask  at [PHONE] {filler}"
    assert all(texts[n] == t for n, t in rows if n >= 100)


def test_no_documents(spark):
    assert privacy.sanitise(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_text_full_of_addresses(spark):
    # Made up: a directory page of 40,000 addresses.
    page = F.expr("array_join(transform(sequence(1, 40000), i -> concat('é user', i, '@mail.example')), ' ')")
    got = privacy.sanitise(spark.range(1).select(F.col("id").alias("doc_id"), page.alias("text"))).first()
    assert all(got["text"][s["start"]:s["end"]] == s["value"] for s in got["email_spans"])
    assert got["sanitised"] == " ".join(["é [EMAIL]"] * 40000)
