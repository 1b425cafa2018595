"""Personal data in texts: fixed forms, and values that share their context.

E-mail addresses, IP addresses, card and phone numbers have forms of their own.  Other
identifiers are told by what stands before them: a name and a sign, as in ``name = value``,
or two plain words, as in ``passport number X1234567``.  Which of these patterns matter is
learned from the corpus itself: the seeds are values of the fixed forms and long hexadecimal
keys.  Patterns and values form a graph.  In each step a pattern's confidence is the mean
belief in its distinct values.  Seeds are certain; other values are believed through the
confident patterns that they also follow, never through the one that is judged.  So each step
can reach patterns that share no value with a seed.  All values of patterns that end up
confident are identifiers, whatever their form.

Places count code points from 0, the end excluded.  Null counts as the empty text.  Each
input row gives one row, repeated keys included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
DISCOVERED = "other"
STEPS = 4
CONFIDENCE = 0.5             # belief from which a value counts, and a pattern's values are taken
LEAST_VALUES = 3             # distinct believed values that a pattern needs

# The fixed forms.  A match can only begin where a run of its characters does, or where
# the last match ended; saying so, and giving nothing back, keeps long runs linear.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a form to be worth looking for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"(?:[0-9][\x20-]?){15}[0-9]",
         "phone": r"\+[0-9]"}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KEY = "[0-9a-fA-F]{32,}"

NAME = r"(?<![\p{L}_])[\p{L}_]{2,30}+\x20?[=:#]\x20?[\"']?"
VALUE = r"[^\s\"',;]{4,}"
# After plain words, only what holds a digit or an at sign can be an identifier.
WORDS = r"(?<![\p{L}_])\p{L}{2,30}+\x20\p{L}{2,30}+\x20"
CODE = r"(?![\p{L}_]++\x20?[=:#])(?=[^\s\"',;0-9@]*+[0-9@])[^\s\"',;]{3,}[^\s\"',;.:!?)]"


def matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches from the left: structs of start, end and value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.zip_with(F.split(text, pattern, -1), found,
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    kind = "array<struct<start: int, end: int, value: string>>"

    def add(state, x):
        start = state["at"] + x["gap"]
        end = start + F.length(x["value"])
        new = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(new)).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))
    return F.aggregate(F.filter(sizes, lambda x: x["value"].isNotNull()), empty, add,
                       lambda state: state["found"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Check-sum of card numbers: every second digit from the right counts double."""
    listed = F.transform(F.split(F.reverse(number), ""), lambda d: F.try_to_number(d, F.lit("9"))
                         .cast("int"))
    counted = F.transform(listed, lambda d, i: F.when(i % 2 == 0, d).otherwise(
        2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(counted, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits(value)).between(16, 19) & passes_luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def of_form(text: Column, kind: str) -> Column:
    """Spans of the valid matches of one fixed form, from the left."""
    valid = F.filter(matches(text, FORMS[kind]), lambda m: is_valid(kind, m["value"]))
    spans = F.transform(valid, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(
        F.array().cast("array<struct<kind: string, start: int, end: int>>"))


def fixed_forms(text: Column) -> Column:
    """All valid matches of the fixed forms, by kind, then from the left."""
    return F.concat(*[of_form(text, kind) for kind in FORMS])


def named_values(text: Column) -> Column:
    """Values that follow a name and a sign, or two words: name (or words), value, start and end."""
    def parts(m):
        name = F.regexp_extract(m["value"], f"^(?:{NAME}|{WORDS})", 0)
        return F.struct(F.lower(F.regexp_extract(name, r"[\p{L}_]+(?:\x20\p{L}+)?", 0)).alias("name"),
                        F.substr(m["value"], F.length(name) + 1).alias("value"),
                        (m["start"] + F.length(name)).alias("start"), m["end"].alias("end"))

    return F.when(text.rlike("[=:#0-9@]"),
                  F.transform(matches(text, f"{NAME}{VALUE}|{WORDS}{CODE}"), parts))


def confident_names(values: DataFrame) -> DataFrame:
    """Patterns whose values are identifiers, from rows of name and value."""
    certain = F.lit(False)
    for kind, pattern in FORMS.items():
        certain = certain | (F.col("value").rlike(f"^(?:{pattern})$") & is_valid(kind, F.col("value")))
    certain = certain | F.col("value").rlike(f"^{KEY}$")
    graph = values.select("name", "value").distinct().withColumn("seed", certain).checkpoint()
    believed = graph.withColumn("belief", F.col("seed").cast("double"))
    for step in range(STEPS):
        if step:    # a value is doubted as much as all its other confident patterns leave open
            doubts = graph.join(names.select("name", F.log(
                1 - F.least("confidence", F.lit(0.99))).alias("doubt")), "name", "left")
            of_value = doubts.groupBy("value").agg(F.sum("doubt").alias("doubts")).filter("doubts < 0")
            others = F.coalesce("doubts", F.lit(0.0)) - F.coalesce("doubt", F.lit(0.0))
            believed = doubts.join(of_value, "value", "left").select(
                "name", F.when(F.col("seed"), 1.0).otherwise(1 - F.exp(others)).alias("belief"))
        names = (believed.groupBy("name")
                 .agg(F.avg("belief").alias("confidence"),
                      F.count_if(F.col("belief") >= CONFIDENCE).alias("values"))
                 .filter((F.col("values") >= LEAST_VALUES) & (F.col("confidence") >= CONFIDENCE))
                 .drop("values").checkpoint())
    return names


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its key, ``fixed`` (spans of the fixed forms) and ``discovered`` spans."""
    ensure_checkpoint_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        # Stored with the rows, so the numbers stay as they are.
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
        fixed_forms(whole).alias("fixed"), named_values(whole).alias("named")).checkpoint()
    values = rows.select("row", "fixed", F.inline("named"))
    names = confident_names(values)
    inside = F.exists("fixed", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"]))
    discovered = (values.filter(~inside).join(names, "name")
                  .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                      F.lit(DISCOVERED).alias("kind"), "start", "end"))).alias("discovered")))
    return rows.join(discovered, "row", "left").select(
        "key", "fixed", F.coalesce("discovered", F.array().cast(
            "array<struct<kind: string, start: int, end: int>>")).alias("discovered"))
