"""Late lines of stored results: right counts, and tasks that do not grow with the tables."""

from __future__ import annotations

import re

from ordercast.operators.scoring import late_lines


def test_more_rows_need_more_tasks_not_larger_ones(spark):
    results = spark.sql("""SELECT 1L AS result_id, 'A' AS category, 'CNN' AS model, timestamp_ntz'2024-01-20 00:00:00' AS finished_at, 2 AS train_weeks
                           UNION ALL SELECT 2L, 'B', 'CNN', timestamp_ntz'2024-01-20 00:00:00', 2""")
    points = spark.sql("SELECT explode(array(1L, 2L)) AS result_id, date'2024-01-15' AS week")
    # 400 lines of one week, loaded one an hour from the 10th on; 241 of them by midnight of the 20th. Each comes twice.
    lines = spark.sql("""SELECT id % 400 AS line_id, 'A' AS category_name, timestamp_ntz'2024-01-09 12:00:00' AS created_at,
                                timestamp_ntz'2024-01-10 00:00:00' + make_dt_interval(0, cast(id % 400 AS int)) AS loaded_at FROM range(800)""")

    def window_tasks(task_rows: int) -> int:
        found = late_lines(results, points, lines, task_rows)
        assert {(r.result_id, r.lines, r.late_lines) for r in found.collect()} == {(1, 400, 159), (2, 0, 0)}
        return int(re.search(r"hashpartitioning\(category#\d+, week#\d+, (\d+)\)", found._jdf.queryExecution().executedPlan().toString())[1])

    assert window_tasks(10) == 81 and window_tasks(5) == 161
