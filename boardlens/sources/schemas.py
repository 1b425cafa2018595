"""Declared schemas of the board tables and the two request tables.

Inputs are always read with these schemas, never inferred, so a drifted file
fails at read time instead of producing silently wrong types.
"""

from pyspark.sql import types as T

TASKS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("assignee_id", T.LongType()),
    T.StructField("priority", T.StringType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("due_date", T.DateType()),
])

TRANSITIONS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("from_column_id", T.LongType()),
    T.StructField("to_column_id", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

BOARD_COLUMNS = T.StructType([
    T.StructField("column_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

RISK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("assignee_id", T.LongType()),
    T.StructField("priority", T.StringType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("days_to_due", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
])

PLAN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("assignee_id", T.LongType()),
    T.StructField("priority", T.StringType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("estimated_days", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("candidates", T.ArrayType(T.LongType())),
])

BY_NAME = {
    "tasks": TASKS,
    "transitions": TRANSITIONS,
    "board_columns": BOARD_COLUMNS,
    "users": USERS,
    "risk_requests": RISK_REQUESTS,
    "plan_requests": PLAN_REQUESTS,
}
