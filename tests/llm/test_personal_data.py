"""Fixed forms against a plain search, and identifiers learned from their context.

All addresses, numbers and keys here are made up for the test.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boardlens.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    number = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return 16 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0
    return kind == "email" or 8 <= len(number) <= 15


def plain_search(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


def found(spark, texts):
    df = spark.createDataFrame([(1, t, "x") for t in texts], "doc_id long, text string, value string")
    return personal_data.find(df).collect()


def check(spark, texts):
    got = sorted([tuple(s) for s in r.fixed] for r in found(spark, texts))
    assert got == sorted(map(plain_search, texts))


def test_fixed_forms(spark):
    check(spark, [
        None, "", "é\U0001f600 a.b@c.example.org, x@y z@w.de. a@b.c_d@e.f", "1.2.3.4.5.6.7.8 300.1.1.1",
        "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (017) 555-7713. +12 +1((((",
        "0001.02.3.255 99999999999999999999.1.1.1", "a" * 200_000, "1" * 100_000, "1 " * 50_000,
        "a." * 50_000 + "@x", "+1 " * 30_000, "4111111111111111 " * 300, "+1 555 123 4567 +1 555 123 4567"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text("a1.@+-( 2\né", max_size=60), min_size=1, max_size=30))
def test_fixed_forms_on_any_text(spark, texts):
    rows = (spark.createDataFrame([(t,) for t in texts], "text string")
            .select(personal_data.fixed_forms(F.col("text")).alias("fixed")).collect())
    assert sorted([tuple(s) for s in r.fixed] for r in rows) == sorted(map(plain_search, texts))


def test_names_are_learned(spark):
    keys = [f"{i:040x}" for i in range(10**6, 10**6 + 8)]
    texts = [f'the secret = "{k}" here' for k in keys]
    texts += ['a secret = "blue-horse" too', "note: nothing", "note: something", "note: anything",
              "mail: a1@b.example.org", "mail: a2@b.example.org"]
    got = {r.fixed[0].kind if r.fixed else None: 0 for r in found(spark, texts)}
    assert set(got) == {None, "email"}
    spans = [(s.start, s.end) for r in found(spark, texts) for s in r.discovered]
    start = texts[0].index(keys[0])
    assert sorted(spans) == sorted([(start, start + 40)] * 8 + [(12, 22)])


def test_patterns_lead_to_further_patterns(spark):
    horses, passes = [f"blue-horse-{i}" for i in range(20)], [f"X123456{i}" for i in range(4)]
    texts = [f"secret = {i:040x}" for i in range(10**6, 10**6 + 180)]
    texts += [f"secret = {h}" for h in horses]
    texts += [f"passphrase = {v}" for v in horses + passes]             # no seed among them
    texts += [f"My passport number {v}." for v in [*passes, "Y7654321"]]    # shares none with secret
    other = [f"room number {i}{i}{i}{i}" for i in range(1, 9)] + ["room number X1234561"]
    other += [f"horse: {h}" for h in horses[:2]] + [f"colour: shade{i}" for i in range(6)]
    df = spark.createDataFrame(list(enumerate(texts + other)), "doc_id long, text string")
    got = {r.key: [(texts + other)[r.key][s.start:s.end] for s in r.discovered]
           for r in personal_data.find(df).collect()}
    for i, text in enumerate(texts):
        assert got[i] == [text.rstrip(".").split(" ")[-1]]
    assert not any(got[len(texts) + i] for i in range(len(other)))


def test_empty_table(spark):
    assert found(spark, []) == []
