WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY created_at DESC,
    CASE store WHEN 'primary' THEN 0 WHEN 'merged' THEN 1 WHEN 'backfill' THEN 2 ELSE 3 END, id) AS rn
  FROM evaluations
)
SELECT id, date, ticket_id, ticket_type, quality, comment, score, experiment_name, run_id, start_time,
  evaluation_key, created_at
FROM r WHERE rn = 1
