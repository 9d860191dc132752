import random
import re
from collections import Counter

from tradelake.llm.personal_data import KINDS, entities, find_personal_data, sanitise, span_text

# Numbers, addresses and names in this file are made up for the tests.


def _plain(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (p, check) in enumerate(patterns) for m in re.finditer(p, text) if check(m[0]))


def test_entities_equal_the_plain_patterns():
    rng = random.Random(11)
    parts = ["a.b@c.de", "@", "x@y", "x@y.z_w@q.rs", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.002.3.4", "4111 1111-1111 1111", "4111111111111112", "+1 (222) 333-4444", "+1 2", "+", "-", ".", " ", "  ", "7", "999", "é", "\n", "+49.30.1234567", "٣", "49927398716 000"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert entities(text) == _plain(text), text
    assert entities("a" * 300_000 + "@" + "1" * 300_000 + "." * 1000) == []


def test_terms_that_give_an_entity_away_are_found(spark):
    rng = random.Random(12)
    common = [f"word{i}" for i in range(40)]

    def filler(n):
        return " ".join(rng.choices(common, k=n))

    rows = [(i, f"{filler(30)} Zorblatt +1 (222) 333-4444 {filler(30)}") for i in range(6)]
    rows += [(10 + i, filler(60)) for i in range(150)]
    copied = f"{filler(20)} Unusual 10.1.2.3 {filler(20)}"  # copies of one text prove nothing
    rows += [(200 + i, copied) for i in range(9)]
    rows += [(300, None), (301, ""), (None, "write to x@y.org now"), (302, "z, " * 100_000), (303, " ".join(f"inhouse 10.9.9.9 turn{i}" for i in range(20_000))), (0, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'own' as terms", "2 as base")
    found = find_personal_data(docs)
    got = [(r.doc_id, r.spans, r.n) for r in found.select("doc_id", span_text("terms").alias("spans"), span_text("base").alias("n")).collect()]
    assert len(got) == len(rows)
    texts = dict(rows)
    for doc, spans, base in got:
        assert base == ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in _plain(texts[doc] or ""))
        if doc is not None and doc < 6:
            kind, start, end = spans.split(":")
            assert texts[doc][int(start) : int(end)] == "Zorblatt" and kind == "removed"
        else:
            assert spans == ""
    clean = sanitise(docs)
    assert clean.columns == ["doc_id", "text", "terms", "base"] and clean.count() == len(rows)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert "[PHONE]" in texts[3] and "Zorblatt" not in texts[3] and "333" not in texts[3]
    assert texts[None] == "write to [EMAIL] now" and texts[300] is None and texts[20] == dict(rows)[20]
    assert texts[200] == copied.replace("10.1.2.3", "[IP]")
    assert sanitise(docs.where("false")).count() == 0


def test_disclosing_terms_are_marked_far_from_the_entity_and_without_it(spark):
    rng = random.Random(13)

    def filler(n):
        return " ".join(f"word{rng.randint(0, 39)}" for _ in range(n))

    rows = [(i, f"{filler(20)} \u0130zorblatt +1 (222) 333-4444 {filler(20)}") for i in range(12)]
    rows += [(20, f"{rows[0][1]} \u0130zorblatt {filler(9)} \u0130ZORBLATT"), (21, f"{filler(30)}, \u0130zorblatt. {filler(9)}"), (None, "\u0130zorblatt"), (None, "\u0130zorblatt")]
    rows += [(100 + i, filler(40)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(docs).select("doc_id", "terms").collect()
    assert len(found) == len(rows)
    assert Counter((r.doc_id, len(r.terms)) for r in found if r.terms) == Counter([*((i, 1) for i in range(12)), (20, 3), (21, 1), (None, 1), (None, 1)])
    assert not any("zorblatt" in r.text.lower() for r in sanitise(docs).collect())


def test_a_term_that_mostly_stands_alone_discloses_nothing(spark):
    rng = random.Random(14)

    def filler(n):
        return " ".join(f"word{rng.randint(0, 39)}" for _ in range(n))

    # Made-up places: one stands beside a number in 3 of 17 texts, the other, far off in characters, in 3 of 4.
    rows = [(i, f"{filler(20)} Seldomby +1 (222) 333-4444 {filler(20)}") for i in range(3)]
    rows += [(10 + i, f"{filler(20)} Seldomby {filler(20)}") for i in range(14)]
    rows += [(30 + i, f"{filler(20)} Oftenham{' ' * 900}+1 (222) 333-5555 {filler(20)}") for i in range(3)]
    rows += [(40, f"{filler(20)} Oftenham {filler(20)}")]
    rows += [(100 + i, filler(40)) for i in range(3000)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.where("size(terms) > 0").collect()} == {30, 31, 32, 40}
