"""Personal data in texts.  All addresses, card and phone numbers are made up for these tests."""

import random
import re

from pyspark.sql import functions as F

from driftwood.llm.personal_data import KINDS, SkipChain, matches

CARD, OTHER = "4790808788808394", "6375986702482655"  # the second fails its check digit


def plain_patterns(text):
    """The patterns as they read, tried from every place of the text."""
    found = [(m.start(), 1, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for label, pattern, least, most in ((3, r"[0-9]([\x20-]?[0-9])+", 12, 19), (4, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in m[0] if d in "0123456789"]
            check = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10
            if least <= len(digits) <= most and (label == 4 or check == 0):
                found.append((m.start(), label, m.end()))
    return sorted(found)


def test_patterns_match_as_they_read():
    pick = random.Random(4)
    parts = ["a@b.c", "a@b", "@", ".", "-", " ", "+1", "555", "(0)", "1.2.3.4", "256.1.1.1", "001.2.3.4.5", CARD, OTHER, "x%", "é", "\n", "_", "0"]
    for _ in range(4_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 9)))
        assert matches(text) == plain_patterns(text), text


def test_likeness_adds_what_patterns_miss(spark):
    fill = ["by the way", "or so", "was told", "at noon"]
    texts = [f"{fill[k % 4]} +1 (2{k:02}) 555-{4000 + k} {fill[k % 3]} {CARD} then {OTHER}, me.{k}@mail.example.com 10.0.{k}.1 version 2.0 of 1984"
             for k in range(60)]
    odd = [None, "", "no digits", "1" * 50_000, "a" * 50_000 + "@", f"{CARD} {CARD}", "+1 (225) 555-4536, later 555-4536."]
    rows = spark.createDataFrame(list(enumerate(odd + texts + texts[:1])), "at int, text string")
    model = SkipChain.fit(rows.where("at >= 7"))
    found = [r["s"] for r in rows.select("at", model.spans(F.col("text")).alias("s")).orderBy("at").collect()]
    assert [len(s or []) for s in found[:5]] == [0] * 5
    assert [(s["kind"], odd[5][s["start"]:s["end"]], s["matched"]) for s in found[5]] == [("card", CARD, False)] * 2
    assert [(s["kind"], odd[6][s["start"]:s["end"]], s["matched"]) for s in found[6]] == [
        ("phone", "+1 (225) 555-4536", True), ("phone", "555-4536", False)]
    for text, spans in zip(texts, found[7:]):
        assert [(s["start"], KINDS.index(s["kind"]) + 1, s["end"]) for s in spans] == plain_patterns(text)


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(None,)], "text string")
    assert len(SkipChain.fit(rows.limit(0)).found([f"{CARD}, 10.0.0.1"])[0]) == 2
    assert [len(r[0] or []) for r in rows.select(SkipChain.fit(rows).spans(F.col("text"))).collect()] == [0]
