WITH st AS (SELECT * FROM evaluations WHERE store = 'primary'),
daily AS (
  SELECT date, ticket_type,
    count(*) AS total_evaluations,
    count(*) FILTER (WHERE quality = 'high_quality') AS good_count,
    count(*) FILTER (WHERE quality = 'low_quality') AS bad_count,
    count(*) FILTER (WHERE quality IN ('skipped', 'unknown')) AS ugly_count,
    avg(score) AS avg_score
  FROM st WHERE date BETWEEN DATE '2025-03-03' AND DATE '2025-06-29'
  GROUP BY date, ticket_type
)
SELECT * FROM daily ORDER BY date DESC, ticket_type NULLS FIRST
