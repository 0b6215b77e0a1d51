"""Reference SQL (DuckDB dialect) for the evaluation jobs, over views named ``scored_reports`` and ``accident_reports``."""

_STATS_CTE = """scored AS (
  SELECT DISTINCT score_id, run_id, model_name, Severity, prediction FROM scored_reports),
confusion AS (
  SELECT run_id, model_name, Severity, prediction, count(*) AS rows FROM scored GROUP BY ALL),
classes AS (
  SELECT run_id, model_name, Severity AS c FROM confusion
  UNION SELECT run_id, model_name, prediction FROM confusion),
stats AS (
  SELECT k.run_id, k.model_name, k.c AS Severity,
    coalesce((SELECT sum(rows) FROM confusion x WHERE x.run_id = k.run_id AND x.model_name = k.model_name
              AND x.Severity = k.c), 0)::BIGINT AS support,
    coalesce((SELECT sum(rows) FROM confusion x WHERE x.run_id = k.run_id AND x.model_name = k.model_name
              AND x.prediction = k.c), 0)::BIGINT AS predicted,
    coalesce((SELECT sum(rows) FROM confusion x WHERE x.run_id = k.run_id AND x.model_name = k.model_name
              AND x.Severity = k.c AND x.prediction = k.c), 0)::BIGINT AS correct
  FROM classes k),
metrics AS (
  SELECT run_id, model_name, sum(support)::BIGINT AS rows,
    sum(correct) / sum(support) AS accuracy,
    sum(CASE WHEN predicted = 0 THEN 0 ELSE support * correct / predicted END) / sum(support) AS precision,
    sum(CASE WHEN support = 0 THEN 0 ELSE correct END) / sum(support) AS recall,
    sum(CASE WHEN correct = 0 THEN 0 ELSE support * 2.0 * correct / (support + predicted) END) / sum(support) AS f1,
    avg(CASE WHEN support > 0 THEN correct / support END) AS balanced_accuracy
  FROM stats GROUP BY run_id, model_name)"""

CONFUSION_COUNTS_SQL = f"WITH {_STATS_CTE}\nSELECT * FROM confusion"

PER_CLASS_METRICS_SQL = f"""WITH {_STATS_CTE}
SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted END AS precision,
  CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS recall,
  CASE WHEN correct = 0 THEN 0.0 ELSE 2.0 * correct / (support + predicted) END AS f1
FROM stats"""

MODEL_METRICS_SQL = f"WITH {_STATS_CTE}\nSELECT * FROM metrics"

ACCURACY_SQL = f"WITH {_STATS_CTE}\nSELECT run_id, model_name, accuracy FROM metrics"

WEIGHTED_PRECISION_SQL = f"WITH {_STATS_CTE}\nSELECT run_id, model_name, precision AS weighted_precision FROM metrics"

WEIGHTED_RECALL_SQL = f"WITH {_STATS_CTE}\nSELECT run_id, model_name, recall AS weighted_recall FROM metrics"

WEIGHTED_F1_SQL = f"WITH {_STATS_CTE}\nSELECT run_id, model_name, f1 AS weighted_f1 FROM metrics"

BALANCED_ACCURACY_SQL = (
    f"WITH {_STATS_CTE}\nSELECT run_id, model_name, balanced_accuracy FROM metrics"
)

# Candidate model kinds in tie-break order.
_BOARD_CTE = f"""{_STATS_CTE},
candidates AS (
  SELECT * FROM (VALUES ('logistic_regression', 0), ('decision_tree', 1), ('random_forest', 2),
                        ('bagged_trees', 3)) t(model_name, position)),
board AS (
  SELECT r.run_id, c.model_name, coalesce(m.precision, 0.0) AS precision, m.precision IS NOT NULL AS present,
    row_number() OVER (PARTITION BY r.run_id ORDER BY coalesce(m.precision, 0.0) DESC, c.position)::INT AS rank
  FROM (SELECT DISTINCT run_id FROM scored_reports) r
  JOIN candidates c ON true
  LEFT JOIN metrics m ON m.run_id = r.run_id AND m.model_name = c.model_name)"""

MODEL_LEADERBOARD_SQL = f"WITH {_BOARD_CTE}\nSELECT * FROM board"

SELECT_BEST_MODEL_SQL = f"WITH {_BOARD_CTE}\nSELECT run_id, model_name, precision FROM board WHERE rank = 1"

METRICS_BY_CONDITION_SQL = """WITH scored AS (
  SELECT DISTINCT score_id, run_id, model_name, ID, Severity, prediction FROM scored_reports),
reports AS (
  SELECT DISTINCT ID, State, Weather_Condition, Civil_Twilight, left(Start_Time, 4) AS Start_Year FROM accident_reports),
faced AS (SELECT * FROM scored LEFT JOIN reports USING (ID)),
long AS (
  SELECT run_id, model_name, 'State' AS factor, State AS level, Severity, prediction FROM faced
  UNION ALL SELECT run_id, model_name, 'Weather_Condition', Weather_Condition, Severity, prediction FROM faced
  UNION ALL SELECT run_id, model_name, 'Civil_Twilight', Civil_Twilight, Severity, prediction FROM faced
  UNION ALL SELECT run_id, model_name, 'Start_Year', Start_Year, Severity, prediction FROM faced),
marked AS (
  SELECT *, count(*) OVER (PARTITION BY run_id, model_name, factor, level, Severity) AS support FROM long),
precisions AS (
  SELECT run_id, model_name, factor, level, prediction AS class, avg((Severity = prediction)::INT) AS precision
  FROM long GROUP BY ALL)
SELECT m.run_id, m.model_name, m.factor, m.level, count(*) AS rows, avg((m.Severity = m.prediction)::INT) AS accuracy,
  avg(coalesce(p.precision, 0)) AS precision,
  sum((m.Severity = m.prediction)::INT / m.support) / count(DISTINCT m.Severity) AS balanced_accuracy
FROM marked m LEFT JOIN precisions p ON p.run_id = m.run_id AND p.model_name = m.model_name AND p.factor = m.factor
  AND p.level IS NOT DISTINCT FROM m.level AND p.class = m.Severity
GROUP BY m.run_id, m.model_name, m.factor, m.level"""

PREDICTION_RELIABILITY_SQL = """WITH bands AS (
  SELECT run_id, model_name,
    CASE WHEN probability >= 0.9 THEN 9 WHEN probability >= 0.8 THEN 8 WHEN probability >= 0.7 THEN 7 WHEN probability >= 0.6 THEN 6
         WHEN probability >= 0.5 THEN 5 WHEN probability >= 0.4 THEN 4 WHEN probability >= 0.3 THEN 3 WHEN probability >= 0.2 THEN 2
         WHEN probability >= 0.1 THEN 1 ELSE 0 END AS band,
    count(*) AS predictions, avg(probability) AS mean_probability, avg((prediction = Severity)::INT) AS accuracy
  FROM (SELECT DISTINCT * FROM scored_reports) WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability) GROUP BY ALL)
SELECT *, sum(abs(accuracy - mean_probability) * predictions) OVER model / sum(predictions) OVER model AS calibration_error
FROM bands WINDOW model AS (PARTITION BY run_id, model_name)"""
