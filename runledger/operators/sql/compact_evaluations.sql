WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY store, run_id ORDER BY created_at DESC, id) AS rn FROM evaluations
)
SELECT id, date, ticket_id, ticket_type, quality, comment, score, experiment_name, run_id, start_time,
  evaluation_key, created_at, store
FROM r WHERE rn = 1
