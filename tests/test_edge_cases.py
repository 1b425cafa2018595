"""Hand-built board covering partial days, due-date edges, reopening and foreign boards."""

import datetime as dt

import pytest

from boardlens.operators import lifecycle as lc
from boardlens.operators import profiles
from boardlens.operators.features import training_rows
from boardlens.sources import schemas

D = dt.datetime


@pytest.fixture(scope="module")
def board(spark):
    created = D(2025, 1, 1)
    due = dt.date(2025, 1, 5)
    tasks = [(t, 1, a, "Media", 3, f"Tarea {t}", "Descripción, con \"comillas\"\ny más", created,
              due) for t, a in [(1, 1), (2, 1), (3, 2), (4, 2), (5, 1), (6, None), (7, 99)]]
    tasks.append((8, 2, 2, "Alta", 2, "T8", None, created, None))
    moves = [(1, None, 11, D(2025, 1, 1, 18)), (1, 11, 13, D(2025, 1, 3, 9)),
             (2, None, 11, D(2025, 1, 2, 9)), (2, 11, 13, D(2025, 1, 5, 23, 59, 59)),
             (3, None, 11, D(2025, 1, 2, 9)), (3, 11, 13, D(2025, 1, 6, 0, 0)),
             (4, None, 11, D(2025, 1, 2, 9)), (4, 11, 13, D(2025, 1, 7, 9)),
             (4, 13, 12, D(2025, 1, 8, 9)), (4, 12, 13, D(2025, 1, 10, 9)),
             (5, None, 11, D(2025, 1, 2, 9)),
             (7, None, 11, D(2025, 1, 2, 9)), (7, 11, 22, D(2025, 1, 8, 9)),
             (8, None, 21, D(2025, 1, 2, 9)), (8, 21, 23, D(2025, 1, 4, 9)),
             (8, 21, 23, D(2025, 1, 4, 9))]
    columns = [(11, 1, 1, "Por hacer"), (12, 1, 2, "En progreso"), (13, 1, 3, "Hecho"),
               (21, 2, 1, None), (22, 2, 2, "Hecho"), (23, 2, 2, "Cerrado")]
    users = [(1, "Ana"), (2, "Luis")]
    return (spark.createDataFrame(tasks, schemas.TASKS),
            spark.createDataFrame(moves, schemas.TRANSITIONS),
            spark.createDataFrame(columns, schemas.BOARD_COLUMNS),
            spark.createDataFrame(users, schemas.USERS))


def test_history_cycle_and_lateness(board):
    tasks, moves, cols, users = board
    hist = {r.task_id: r for r in lc.task_history(tasks, moves, cols).collect()}
    assert set(hist) == {1, 2, 3, 4, 5, 6, 7}
    assert [hist[t].cycle_days for t in (1, 2, 3, 4, 5, 6, 7)] == [1, 3, 3, 5, None, None, 6]
    fin = {r.task_id: r for r in lc.finished_history(tasks, moves, cols).collect()}
    assert {t: (r.is_late, r.delay_days) for t, r in fin.items()} == {
        1: (0, -2), 2: (0, 0), 3: (1, 1), 4: (1, 2), 7: (1, 3)}
    assert hist[6].assignee_id == -1


def test_baseline_labels_use_own_board(board):
    tasks, moves, cols, users = board
    lab = {r.task_id: r for r in lc.labelled_tasks(tasks, moves, cols, users).collect()}
    assert 8 not in lab
    assert {t: r.is_late for t, r in lab.items()} == {1: 0, 2: 0, 3: 1, 4: 1, 5: 0, 6: 0, 7: 0}
    assert {t: r.days_to_due for t, r in lab.items()} == {
        1: 1, 2: -1, 3: -1, 4: -3, 5: 0, 6: 0, 7: 0}
    assert lab[7].assignee_id == -1 and lab[6].assignee_id == -1


def test_assignee_statistics_differ_by_row_set(board):
    tasks, moves, cols, users = board
    rows = training_rows(lc.completed_tasks(tasks, moves, cols))
    stats = {r.assignee_id: r for r in profiles.assignee_training_stats(rows).collect()}
    assert stats[2].user_tasks_count == 2 and stats[2].user_delay_rate == 1.0
    assert stats[2].user_avg_days_real == 4.0
    live = {r.assignee_id: r for r in profiles.assignee_live_stats(
        tasks, lc.task_milestones(moves, cols)).collect()}
    assert live[2].user_tasks_count == 3
    assert abs(live[2].user_delay_rate - 2 / 3) < 1e-12
    assert abs(live[2].user_avg_days_real - 10 / 3) < 1e-12


def test_reopened_and_terminal_ties(board):
    tasks, moves, cols, users = board
    term = {r.column_id for r in lc.terminal_columns(cols).collect()}
    assert term == {13, 22, 23}
    reopened = {r.task_id: r.reopen_moves for r in lc.reopened_tasks(tasks, moves, cols).collect()}
    assert reopened == {4: 1}
