"""Personal data: the patterns against plain regular expressions, the model on forms that they miss.  All data are made up."""

import re

import numpy as np
import pytest

from edumart.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def holds(kind, found):
        digits = [int(d) for d in found if "0" <= d <= "9"]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            odd, even = digits[::-1][::2], digits[::-1][1::2]
            return 13 <= len(digits) <= 19 and (sum(odd) + sum(2 * d - 9 * (d > 4) for d in even)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if holds(k, m[0])]


@pytest.fixture(scope="module")
def model(spark):
    snippets = [(i, t) for i, t in enumerate(["write to me", "la casa es", "then we said, and", None, "", "der Hund ist"])]
    return personal_data.train(spark.createDataFrame(snippets, "doc_id long, text string"))


def test_patterns_match_plain_expressions():
    rng = np.random.default_rng(6)
    pieces = ["a.b@c.de", "@", ".", "%x", " ", "-", "+", "(1)", "12", "4111 1111 1111 1111", "4111111111111111", "1.2.3.4", "300.1.1.1", "é", "+49 (30) 1234567", "x_y"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces, rng.integers(1, 9)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_other_forms_are_found_and_lookalikes_left(model):
    texts = {
        "Mail jo.doe (at) mail dot example dot org now": ["jo.doe (at) mail dot example dot org"],
        "call (279) 555-0216 or 521-555-2373 today": ["(279) 555-0216", "521-555-2373"],
        "cards 4111111111111111 5500005555555559 here": ["4111111111111111", "5500005555555559"],
        "the server 10[.]20[.]30[.]40 is down": ["10[.]20[.]30[.]40"],
        "order 4111111111111112 of 2024-05-17 12:30:59 costs 1.299.000,00": [],
        "meet at home. We look at page 12 of version 2.0.1": [],
        "key 6df57b16f87eabefefcab67b433efd90636bb6bd and 978-3-16-148410-0": [],
    }
    for text, wanted in texts.items():
        assert [text[a:b] for _, a, b, added in personal_data.find_spans(text, model) if added] == wanted, text


def test_forms_not_seen_in_training(model):
    made_up = iter(personal_data._Examples(["we met", "una cosa"], seed=1234))
    found, wanted = set(), set()
    for i, (text, spans) in zip(range(400), made_up, strict=False):
        found |= {(i, *s[:3]) for s in personal_data.find_spans(text, model)}
        wanted |= {(i, personal_data.KINDS[k], a, b) for k, a, b in spans}
    assert len(found & wanted) > 0.93 * max(len(found), len(wanted))


def test_whole_texts_and_odd_rows(spark, model):
    long = "a" * 300_000 + " 1" * 50_000 + "7" * 100_000 + " ¡é! jo@mail.example.com"
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (3, long, "x"), (None, "+1 (279) 555-0216", "x")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, found string"), model).collect()
    spans = [(r.doc_id, [tuple(s) for s in r.found]) for r in found]
    mail = [("email", len(long) - 19, len(long), False)]
    assert spans == [(1, []), (2, []), (3, mail), (3, mail), (None, [("phone", 0, 17, False)])]
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
