"""Lifecycle jobs against their SQL statements, on the small and the odd tables."""

import pytest

from boardlens.plans import lifecycle as jobs
from tests.conftest import assert_same_rows

CASES = [
    ("terminal_columns", jobs.terminal_columns, jobs.TERMINAL_COLUMNS_SQL, False),
    ("task_start_times", jobs.task_start_times, jobs.TASK_START_TIMES_SQL, False),
    ("task_finish_times", jobs.task_finish_times, jobs.TASK_FINISH_TIMES_SQL, False),
    ("task_finish_own_project", jobs.task_finish_own_project,
     jobs.TASK_FINISH_OWN_PROJECT_SQL, False),
    ("task_history", jobs.task_history, jobs.TASK_HISTORY_SQL, True),
    ("completed_tasks", jobs.completed_tasks, jobs.COMPLETED_TASKS_SQL, False),
    ("labelled_tasks", jobs.labelled_tasks, jobs.LABELLED_TASKS_SQL, False),
    ("task_detail", jobs.task_detail, jobs.TASK_DETAIL_SQL, False),
    ("assignee_task_history", jobs.assignee_task_history, jobs.ASSIGNEE_TASK_HISTORY_SQL, True),
    ("first_tasks", jobs.first_tasks, jobs.FIRST_TASKS_SQL, True),
    ("reopened_tasks", jobs.reopened_tasks, jobs.REOPENED_TASKS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_lifecycle_matches_sql(spark, small_dir, odd_dir, name, job, sql, ordered):
    for base in (small_dir, odd_dir):
        assert_same_rows(job(spark, base), sql, base, ordered=ordered)
