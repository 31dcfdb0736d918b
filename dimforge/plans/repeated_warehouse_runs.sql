WITH {{FEED_CHECKS}},
visits AS (
  SELECT insurance_number AS patient, visit_date,
    CASE WHEN received_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN 1 WHEN received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 2 ELSE 3 END AS run
  FROM accepted
),
-- The second run adds to what the first stored; the third starts from empty marts.
sizes AS (
  SELECT r.run, count(DISTINCT patient) AS patients, count(DISTINCT (patient, visit_date)) FILTER (visit_date IS NOT NULL) AS versions
  FROM (VALUES (1, 1), (2, 1), (3, 3)) r(run, since) LEFT JOIN visits v ON v.run BETWEEN r.since AND r.run
  GROUP BY r.run
),
loads AS (
  SELECT run, 'patient_current' AS table_name, ['truncate_insert', 'merge', 'truncate_insert'][run] AS strategy, patients AS rows_after FROM sizes
  UNION ALL
  SELECT run, 'patient_history', ['truncate_insert', 'merge', 'merge'][run], versions FROM sizes
)
SELECT run, table_name, strategy, coalesce(lag(rows_after) OVER (PARTITION BY table_name ORDER BY run), 0) AS rows_before,
  CASE WHEN run = 2 THEN 0 ELSE rows_before END AS emptied, rows_after
FROM loads
