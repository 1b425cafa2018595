"""Model input encodings.

Extended model layout (positions of the feature vector):

    0 points, 1 estimated_days, 2 text_length, 3 user_tasks_count,
    4 user_delay_rate, 5 user_avg_days_real, 6 priority_Alta,
    7 priority_Baja, 8 priority_Media, then 9 + slot named user_<slot>

The assignee one-hot is sparse: each row sets at most one slot, and the slot
table (one row per training assignee) is joined as a size-checked broadcast.
Long-form outputs list one row per (row, position) without ever building a
dense vector.

The baseline text features are TF-IDF weights: lower-cased tokens, the most
frequent terms kept, ``idf = ln((1 + N) / (1 + df)) + 1`` and L2-normalised
per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions import rules, text

NUMERIC_FEATURES = ["points", "estimated_days", "text_length", "user_tasks_count",
                    "user_delay_rate", "user_avg_days_real"]
PRIORITY_FEATURES = ["priority_Alta", "priority_Baja", "priority_Media"]
BASE_FEATURES = NUMERIC_FEATURES + PRIORITY_FEATURES
SLOT_PREFIX = "user_"


def feature_names(n_slots: int) -> list:
    return BASE_FEATURES + [f"{SLOT_PREFIX}{i}" for i in range(n_slots)]


def sanitize(c) -> Column:
    """Doubles with NULL, NaN and infinities replaced by 0."""
    v = (F.col(c) if isinstance(c, str) else c).cast("double")
    bad = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(v)


def priority_indicators(df: DataFrame, unknown: str = "zeros", key: str = "task_id") -> DataFrame:
    alta, baja, media = rules.priority_indicators("priority", unknown)
    return df.select(key, alta.alias("priority_alta"), baja.alias("priority_baja"),
                     media.alias("priority_media"))


def assignee_vocabulary(rows: DataFrame) -> DataFrame:
    """Slot table: every assignee id of the rows, numbered in numeric order.

    The window runs over the distinct assignees (one row each), whose number
    is bounded by the people on the boards, not by the tasks.
    """
    ids = rows.select("assignee_id").distinct()
    return ids.select(
        (F.row_number().over(Window.orderBy("assignee_id")) - 1).cast("int").alias("slot"),
        "assignee_id")


def with_slot(df: DataFrame, vocabulary: DataFrame, key: str = "assignee_id") -> DataFrame:
    """Adds ``slot`` (NULL for assignees outside the slot table)."""
    slots = vocabulary.select(F.col("assignee_id").alias(key), "slot")
    return df.join(slots, key, "left")


def with_encoded_columns(df: DataFrame, unknown: str) -> DataFrame:
    """Adds the nine base feature columns as sanitized doubles."""
    alta, baja, media = rules.priority_indicators("priority", unknown)
    out = df.withColumns({"priority_Alta": alta, "priority_Baja": baja,
                          "priority_Media": media})
    return out.withColumns({c: sanitize(c) for c in BASE_FEATURES})


def long_form(encoded: DataFrame, key: str, keep_zeros: bool = True) -> DataFrame:
    """One row per (key, position): the nine base features and the slot."""
    items = [F.struct(F.lit(i).alias("position"), F.lit(name).alias("name"),
                      F.col(name).alias("value")) for i, name in enumerate(BASE_FEATURES)]
    slot_item = F.struct((F.lit(len(BASE_FEATURES)) + F.col("slot")).cast("int").alias("position"),
                         F.concat(F.lit(SLOT_PREFIX), F.col("slot").cast("string")).alias("name"),
                         F.lit(1.0).alias("value"))
    all_items = F.when(F.col("slot").isNull(), F.array(*items)).otherwise(
        F.array(*items, slot_item))
    out = encoded.select(key, F.explode(all_items).alias("_f")).select(
        key, F.col("_f.position").cast("int").alias("position"), F.col("_f.name").alias("name"),
        F.col("_f.value").alias("value"))
    return out if keep_zeros else out.filter(F.col("value") != 0.0)


# Baseline text features -------------------------------------------------------------

PART_DOCS = 20_000  # documents whose terms a task counts, about
MIN_PARTS = 8


def term_counts(docs: DataFrame, n_docs: int, key: str = "task_id", text_col: str = "text") -> DataFrame:
    """(key, term, c): occurrences of each token in each document.

    Texts are dealt out by document before they are split.  The number of parts follows the
    number of documents, so a task's memory does not, and later steps by document need no shuffle.
    """
    dealt = docs.select(key, text_col).repartition(n_docs // PART_DOCS + MIN_PARTS, key)
    return (dealt.select(key, F.explode(text.tokens(text_col)).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("c")))


def tfidf_vocabulary(docs: DataFrame, max_terms: int = 4000, key: str = "task_id",
                     text_col: str = "text", n_docs: int | None = None) -> DataFrame:
    """The ``max_terms`` most frequent terms (ties by term), with document counts and idf."""
    if n_docs is None:
        n_docs = docs.count()
    counts = term_counts(docs, n_docs, key, text_col)
    per_term = counts.groupBy("term").agg(F.sum("c").cast("bigint").alias("term_count"),
                                          F.count(F.lit(1)).alias("doc_count"))
    top = per_term.orderBy(F.col("term_count").desc(), F.col("term").asc()).limit(max_terms)
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("doc_count"))) + 1.0
    return top.withColumn("idf", idf)


def tfidf_vectors(docs: DataFrame, vocabulary: DataFrame, key: str = "task_id",
                  text_col: str = "text", n_docs: int | None = None) -> DataFrame:
    """Long-form weights: ``c * idf`` per (document, vocabulary term), L2-normalised."""
    if n_docs is None:
        n_docs = docs.count()
    # The vocabulary holds the few thousand terms it was limited to.
    raw = (term_counts(docs, n_docs, key, text_col)
           .join(F.broadcast(vocabulary.select("term", "idf")), "term")
           .withColumn("raw", F.col("c") * F.col("idf")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))


def imputation_medians(rows: DataFrame, columns: list) -> DataFrame:
    """Exact medians (mean of the two middle values for an even count)."""
    return rows.agg(*[F.median(F.col(c).cast("double")).alias(f"{c}_median") for c in columns])
