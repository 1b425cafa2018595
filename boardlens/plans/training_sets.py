"""Training sets, their statistics, splits and model input encodings.

Jobs take ``(spark, base_dir)``.  ``*_SQL`` constants restate the results
whose values are fixed in plain SQL over the tables; the test suite runs them
in DuckDB.  Split membership is seeded and checked by properties instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions import text
from boardlens.operators import encoding, features, profiles, reports, sampling
from boardlens.operators import lifecycle as lc
from boardlens.operators.requests import validate_plan_requests
from boardlens.plans.lifecycle import HISTORY_CTE, LABELLED_TASKS_SQL, MILESTONES_CTE
from boardlens.plans.requests import VALIDATE_PLAN_REQUESTS_SQL
from boardlens.sources.board import Board, read_board, read_table


# Shared building blocks --------------------------------------------------------------

def training_table(b: Board) -> DataFrame:
    """Extended training rows of a board."""
    return features.training_rows(lc.completed_tasks(b.tasks, b.transitions, b.board_columns))


def labelled_table(b: Board) -> DataFrame:
    return lc.labelled_tasks(b.tasks, b.transitions, b.board_columns, b.users)


def live_stats_table(b: Board) -> DataFrame:
    milestones = lc.task_milestones(b.transitions, b.board_columns)
    return profiles.assignee_live_stats(b.tasks, milestones)


def timed_training_table(b: Board) -> DataFrame:
    """Extended training rows with their start and finish."""
    completed = lc.completed_tasks(b.tasks, b.transitions, b.board_columns)
    times = completed.select("task_id", "started_at", "finished_at")
    return features.training_rows(completed).join(times, "task_id")


def extended_inputs(rows: DataFrame, vocabulary: DataFrame, stats: DataFrame | None = None
                    ) -> DataFrame:
    """Training rows with assignee statistics, base features and slot.

    ``stats`` has a row for each assignee, or for each task if it names tasks; by default it is
    made from the rows themselves.  Rows without statistics get zeros.
    """
    if stats is None:
        stats = profiles.assignee_training_stats(rows)
    key = "task_id" if "task_id" in stats.columns else "assignee_id"
    with_stats = rows.join(stats.select(key, *profiles.LIVE_COLUMNS), key, "left").fillna(
        0, subset=profiles.LIVE_COLUMNS)
    return encoding.with_slot(encoding.with_encoded_columns(with_stats, "zeros"), vocabulary)


# Names under which task tables carry the assignee.
ASSIGNEE_NAMES = ("assignee_id", "asignado_a", "asignado_id")


def table_inputs(tasks: DataFrame, live_stats: DataFrame, vocabulary: DataFrame,
                 unknown: str = "zeros") -> DataFrame:
    """Model-aligned base features and slot for every task of a task table.

    The task table may be loosely typed: missing text columns count as
    empty, the assignee may come under any of ``ASSIGNEE_NAMES``, a NULL,
    missing or unreadable one is -1, and points that are NULL, unparseable, NaN or
    infinite are 0.
    """
    cols = set(tasks.columns)
    title = F.col("title") if "title" in cols else F.lit(None).cast("string")
    description = F.col("description") if "description" in cols else F.lit(None).cast("string")
    named = [c for c in ASSIGNEE_NAMES if c in cols]
    assignee = F.coalesce(*[F.expr(f"try_cast({c} AS bigint)") for c in named], F.lit(-1))
    priority = F.col("priority") if "priority" in cols else F.lit(None).cast("string")
    points = F.col("points") if "points" in cols else F.lit(None)
    prepared = tasks.select(
        "task_id",
        assignee.cast("bigint").alias("assignee_id"),
        priority.alias("priority"),
        encoding.sanitize(F.expr("try_cast(points AS double)") if "points" in cols
                          else points).alias("points"),
        text.code_points(text.joined_text(title, description)).alias("text_length"),
    ).withColumn("estimated_days", F.col("points"))
    with_stats = profiles.attach_live_stats(prepared, live_stats)
    return encoding.with_slot(encoding.with_encoded_columns(with_stats, unknown), vocabulary)


def serving_inputs(accepted: DataFrame, live_stats: DataFrame, vocabulary: DataFrame,
                   assignee_col: str = "assignee_id") -> DataFrame:
    """Model-aligned base features and slot for validated plan requests."""
    prepared = accepted.withColumns({
        "text_length": text.code_points(text.joined_text()),
    })
    with_stats = profiles.attach_live_stats(prepared, live_stats, key=assignee_col)
    return encoding.with_slot(encoding.with_encoded_columns(with_stats, "media"), vocabulary,
                              key=assignee_col)


# SQL statements of the fixed results --------------------------------------------------

TRAINING_CTE = HISTORY_CTE + """,
training AS (
    SELECT task_id, assignee_id, priority, points, CAST(points AS DOUBLE) AS estimated_days,
           CAST(length(coalesce(title, '') || ' ' || coalesce(description, '')) AS INTEGER)
               AS text_length,
           CASE WHEN CAST(finished_at AS DATE) > due_date THEN 1 ELSE 0 END AS is_late,
           CAST(cycle_days AS DOUBLE) AS cycle_days
    FROM history WHERE started_at IS NOT NULL AND finished_at IS NOT NULL
),
stats AS (
    SELECT assignee_id, count(*) AS user_tasks_count, CAST(sum(is_late) AS BIGINT) AS user_delays,
           avg(is_late) AS user_delay_rate, avg(cycle_days) AS user_avg_days_real
    FROM training GROUP BY assignee_id
),
vocab AS (
    SELECT CAST(row_number() OVER (ORDER BY assignee_id) - 1 AS INTEGER) AS slot, assignee_id
    FROM (SELECT DISTINCT assignee_id FROM training)
)"""

TRAINING_ROWS_SQL = "WITH " + TRAINING_CTE + """
SELECT * FROM training"""

ASSIGNEE_TRAINING_STATS_SQL = "WITH " + TRAINING_CTE + """
SELECT * FROM stats"""

_LIVE_CTE = """,
live AS (
    SELECT t.assignee_id, count(*) AS user_tasks_count,
           avg(CASE WHEN CAST(m.finished_at AS DATE) > t.due_date THEN 1.0 ELSE 0.0 END)
               AS user_delay_rate,
           avg(CAST(date_sub('day', m.started_at, m.finished_at) AS DOUBLE))
               AS user_avg_days_real
    FROM tasks t JOIN milestones m USING (task_id)
    WHERE t.assignee_id IS NOT NULL AND m.finished_at IS NOT NULL
    GROUP BY t.assignee_id
)"""

ASSIGNEE_LIVE_STATS_SQL = "WITH " + MILESTONES_CTE + _LIVE_CTE + """
SELECT * FROM live"""

LABEL_DISTRIBUTION_SQL = "WITH " + TRAINING_CTE + """
SELECT is_late, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM training GROUP BY is_late"""

ASSIGNEE_STATS_AT_START_SQL = "WITH " + TRAINING_CTE + """,
timed AS (
    SELECT t.*, h.started_at, h.finished_at FROM training t JOIN history h USING (task_id)
)
SELECT t.task_id, any_value(t.assignee_id) AS assignee_id, count(p.task_id) AS user_tasks_count,
       coalesce(avg(CAST(p.is_late AS DOUBLE)), 0) AS user_delay_rate,
       coalesce(avg(p.cycle_days), 0) AS user_avg_days_real
FROM timed t LEFT JOIN timed p
    ON p.assignee_id = t.assignee_id AND p.finished_at < t.started_at AND p.task_id <> t.task_id
GROUP BY t.task_id"""

PRIORITY_INDICATORS_SQL = "WITH " + TRAINING_CTE + """
SELECT task_id,
       CASE WHEN priority = 'Alta' THEN 1.0 ELSE 0.0 END AS priority_alta,
       CASE WHEN priority = 'Baja' THEN 1.0 ELSE 0.0 END AS priority_baja,
       CASE WHEN priority = 'Media' THEN 1.0 ELSE 0.0 END AS priority_media
FROM training"""

ASSIGNEE_VOCABULARY_SQL = "WITH " + TRAINING_CTE + """
SELECT slot, assignee_id FROM vocab"""

CLASS_WEIGHTS_SQL = "WITH " + TRAINING_CTE + """
SELECT is_late, count(*) AS n_class,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM training GROUP BY is_late"""

BASELINE_IMPUTATION_MEDIANS_SQL = """
SELECT median(assignee_id) AS assignee_id_median, median(points) AS points_median,
       median(days_to_due) AS days_to_due_median
FROM (""" + LABELLED_TASKS_SQL + ")"

_TFIDF_CTE = """docs AS (""" + LABELLED_TASKS_SQL + """),
tokens AS (
    SELECT task_id, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}')) AS term
    FROM docs
),
counts AS (SELECT task_id, term, count(*) AS c FROM tokens GROUP BY task_id, term),
vocab AS (
    SELECT term, CAST(sum(c) AS BIGINT) AS term_count, count(*) AS doc_count,
           ln((1.0 + (SELECT count(*) FROM docs)) / (1.0 + count(*))) + 1.0 AS idf
    FROM counts GROUP BY term
    ORDER BY term_count DESC, term LIMIT 4000
)"""

TFIDF_VOCABULARY_SQL = "WITH " + _TFIDF_CTE + """
SELECT term, term_count, doc_count, idf FROM vocab"""

TFIDF_VECTORS_SQL = "WITH " + _TFIDF_CTE + """,
raw AS (SELECT c.task_id, c.term, c.c * v.idf AS raw FROM counts c JOIN vocab v USING (term))
SELECT task_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY task_id)) AS weight
FROM raw"""

_BASE_LONG = """
    SELECT {key}, 0 AS position, 'points' AS name, {points} AS value FROM enc
    UNION ALL SELECT {key}, 1, 'estimated_days', {estimated} FROM enc
    UNION ALL SELECT {key}, 2, 'text_length', text_length FROM enc
    UNION ALL SELECT {key}, 3, 'user_tasks_count', user_tasks_count FROM enc
    UNION ALL SELECT {key}, 4, 'user_delay_rate', user_delay_rate FROM enc
    UNION ALL SELECT {key}, 5, 'user_avg_days_real', user_avg_days_real FROM enc
    UNION ALL SELECT {key}, 6, 'priority_Alta', p_alta FROM enc
    UNION ALL SELECT {key}, 7, 'priority_Baja', p_baja FROM enc
    UNION ALL SELECT {key}, 8, 'priority_Media', p_media FROM enc
    UNION ALL SELECT {key}, 9 + slot, 'user_' || slot, 1.0 FROM enc WHERE slot IS NOT NULL"""

EXTENDED_FEATURE_VECTORS_SQL = "WITH " + TRAINING_CTE + """,
enc AS (
    SELECT r.task_id, CAST(r.points AS DOUBLE) AS points, r.estimated_days,
           CAST(r.text_length AS DOUBLE) AS text_length,
           CAST(s.user_tasks_count AS DOUBLE) AS user_tasks_count,
           s.user_delay_rate, s.user_avg_days_real,
           CASE WHEN r.priority = 'Alta' THEN 1.0 ELSE 0.0 END AS p_alta,
           CASE WHEN r.priority = 'Baja' THEN 1.0 ELSE 0.0 END AS p_baja,
           CASE WHEN r.priority = 'Media' THEN 1.0 ELSE 0.0 END AS p_media,
           v.slot
    FROM training r JOIN stats s USING (assignee_id) LEFT JOIN vocab v USING (assignee_id)
)""" + _BASE_LONG.format(key="task_id", points="points", estimated="estimated_days")

_TABLE_ENC = """,
enc AS (
    SELECT t.task_id, CAST(coalesce(t.points, 0) AS DOUBLE) AS points,
           CAST(length(coalesce(t.title, '') || ' ' || coalesce(t.description, '')) AS DOUBLE)
               AS text_length,
           coalesce(CAST(l.user_tasks_count AS DOUBLE), 0.0) AS user_tasks_count,
           coalesce(l.user_delay_rate, 0.0) AS user_delay_rate,
           coalesce(l.user_avg_days_real, 0.0) AS user_avg_days_real,
           CASE WHEN t.priority = 'Alta' THEN 1.0 ELSE 0.0 END AS p_alta,
           CASE WHEN t.priority = 'Baja' THEN 1.0 ELSE 0.0 END AS p_baja,
           CASE WHEN t.priority = 'Media' {media_extra} THEN 1.0 ELSE 0.0 END AS p_media,
           v.slot
    FROM tasks t
    LEFT JOIN live l ON l.assignee_id = coalesce(t.assignee_id, -1)
    LEFT JOIN vocab v ON v.assignee_id = coalesce(t.assignee_id, -1)
)"""

def _table_vectors_sql(media_extra: str, nonzero: bool) -> str:
    body = ("WITH " + TRAINING_CTE + _LIVE_CTE + _TABLE_ENC.format(media_extra=media_extra)
            + ", long AS (" + _BASE_LONG.format(key="task_id", points="points",
                                                  estimated="points") + ")")
    return body + "\nSELECT * FROM long" + (" WHERE value <> 0" if nonzero else "")


TABLE_FEATURE_VECTORS_SQL = _table_vectors_sql("", nonzero=False)
EXPLAIN_FEATURES_SQL = _table_vectors_sql(
    "OR t.priority IS NULL OR t.priority NOT IN ('Alta', 'Baja', 'Media')", nonzero=True)

SERVING_FEATURE_VECTORS_SQL = "WITH " + TRAINING_CTE + _LIVE_CTE + """,
accepted AS (""" + VALIDATE_PLAN_REQUESTS_SQL + """),
enc AS (
    SELECT r.request_id, CAST(r.points AS DOUBLE) AS points,
           CAST(r.estimated_days AS DOUBLE) AS estimated_days,
           CAST(length(r.title || ' ' || r.description) AS DOUBLE) AS text_length,
           coalesce(CAST(l.user_tasks_count AS DOUBLE), 0.0) AS user_tasks_count,
           coalesce(l.user_delay_rate, 0.0) AS user_delay_rate,
           coalesce(l.user_avg_days_real, 0.0) AS user_avg_days_real,
           CASE WHEN r.priority = 'Alta' THEN 1.0 ELSE 0.0 END AS p_alta,
           CASE WHEN r.priority = 'Baja' THEN 1.0 ELSE 0.0 END AS p_baja,
           CASE WHEN r.priority IN ('Alta', 'Baja') THEN 0.0 ELSE 1.0 END AS p_media, v.slot
    FROM accepted r LEFT JOIN live l USING (assignee_id) LEFT JOIN vocab v USING (assignee_id)
)""" + _BASE_LONG.format(key="request_id", points="points", estimated="estimated_days")


# Jobs ---------------------------------------------------------------------------------

def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extended training rows: finished tasks with estimate, text length and label."""
    return training_table(read_board(spark, base_dir))


def assignee_training_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-assignee statistics over the extended training rows."""
    return profiles.assignee_training_stats(training_table(read_board(spark, base_dir)))


def assignee_stats_at_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignee history as it was known when each training task started."""
    return profiles.assignee_stats_at_start(timed_training_table(read_board(spark, base_dir)))


def assignee_live_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring-time per-assignee statistics over all finished tasks."""
    return live_stats_table(read_board(spark, base_dir))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late and on-time counts and shares of the extended training rows."""
    return reports.label_distribution(training_table(read_board(spark, base_dir)))


def training_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gates checked before training both models, and the calibration fold count."""
    b = read_board(spark, base_dir)
    extended = sampling.class_counts(training_table(b), "is_late")
    baseline = sampling.class_counts(labelled_table(b), "is_late")
    n_ext, n_base = sum(extended.values()), sum(baseline.values())
    folds = sampling.fold_count(extended)
    row = [(n_ext, n_ext >= 10, len(extended), n_base, len(baseline), len(baseline) == 2, folds)]
    schema = ("n_extended bigint, extended_ready boolean, extended_classes bigint, "
              "n_baseline bigint, baseline_classes bigint, baseline_ready boolean, "
              "calibration_folds int")
    return spark.createDataFrame(row, schema)


def priority_indicators(spark: SparkSession, base_dir: str, unknown: str = "zeros") -> DataFrame:
    """Alta, Baja and Media indicators of every training row."""
    return encoding.priority_indicators(training_table(read_board(spark, base_dir)), unknown)


def assignee_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot table of the assignee one-hot, in numeric order of the ids."""
    return encoding.assignee_vocabulary(training_table(read_board(spark, base_dir)))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """80/20 hold-out split of the training rows keeping class shares (seed 42)."""
    rows = training_table(read_board(spark, base_dir))
    return sampling.stratified_split(rows).select("task_id", "is_late", "split")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights of the extended training rows."""
    return sampling.class_weights(training_table(read_board(spark, base_dir)))


def calibration_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stratified calibration fold of every training-split row."""
    rows = training_table(read_board(spark, base_dir))
    k = sampling.fold_count(sampling.class_counts(rows, "is_late"))
    return sampling.calibration_folds(sampling.stratified_split(rows), k).select(
        "task_id", "split", "fold")


def baseline_imputation_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training medians that fill missing baseline numeric inputs."""
    rows = labelled_table(read_board(spark, base_dir))
    return encoding.imputation_medians(rows, ["assignee_id", "points", "days_to_due"])


def tfidf_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline text vocabulary: the 4,000 most frequent terms with idf."""
    docs = labelled_table(read_board(spark, base_dir))
    return encoding.tfidf_vocabulary(docs)


def tfidf_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline text weights in long form, one row per task and term."""
    docs = labelled_table(read_board(spark, base_dir))
    n = docs.count()
    return encoding.tfidf_vectors(docs, encoding.tfidf_vocabulary(docs, n_docs=n), n_docs=n)


def extended_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extended model inputs of every training row in long form."""
    rows = training_table(read_board(spark, base_dir))
    vocab = encoding.assignee_vocabulary(rows)
    return encoding.long_form(extended_inputs(rows, vocab), "task_id")


def table_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-aligned inputs of every task of the task table in long form."""
    b = read_board(spark, base_dir)
    vocab = encoding.assignee_vocabulary(training_table(b))
    return encoding.long_form(table_inputs(b.tasks, live_stats_table(b), vocab), "task_id")


def explain_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-zero model inputs of every task, by position and name."""
    b = read_board(spark, base_dir)
    vocab = encoding.assignee_vocabulary(training_table(b))
    inputs = table_inputs(b.tasks, live_stats_table(b), vocab, unknown="media")
    return encoding.long_form(inputs, "task_id", keep_zeros=False)


def serving_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-aligned inputs of every valid plan request in long form."""
    b = read_board(spark, base_dir)
    accepted, _ = validate_plan_requests(read_table(spark, base_dir, "plan_requests"))
    vocab = encoding.assignee_vocabulary(training_table(b))
    inputs = serving_inputs(accepted, live_stats_table(b), vocab)
    return encoding.long_form(inputs, "request_id")
