"""Reference SQL (DuckDB dialect) for the split sizes, over ``accident_reports``."""

from sevlab.plans.reports_sql import CLEANED_CTE

SPLIT_CLASS_COUNTS_SQL = f"""WITH {CLEANED_CTE},
classes AS (SELECT Severity, count(*) AS n_c FROM cleaned GROUP BY Severity),
sizes AS (SELECT sum(n_c)::BIGINT AS n, (sum(n_c) - ceil(0.2 * sum(n_c)))::BIGINT AS n_train FROM classes),
shares AS (
  SELECT Severity, n_c, n, n_train, (n_train * n_c) // n AS base, (n_train * n_c) % n AS rem
  FROM classes, sizes),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, Severity) AS r,
         n_train - sum(base) OVER () AS leftover
  FROM shares),
quota AS (SELECT Severity, n_c, base + CASE WHEN r <= leftover THEN 1 ELSE 0 END AS train FROM ranked)
SELECT Severity, 'train' AS split, train::BIGINT AS rows FROM quota
UNION ALL SELECT Severity, 'test', (n_c - train)::BIGINT FROM quota"""
