WITH p AS (
  SELECT DISTINCT id, start_time FROM runs WHERE project = 'evaluators' AND start_time IS NOT NULL
), r AS (
  SELECT CAST(start_time AS DATE) AS date, id, start_time,
    CAST(row_number() OVER (PARTITION BY CAST(start_time AS DATE) ORDER BY start_time DESC, id) AS INTEGER) AS rank
  FROM p
)
SELECT * FROM r WHERE rank <= 500
