WITH st AS (SELECT * FROM evaluations WHERE store = 'primary'),
le AS (SELECT * FROM latest_experiments WHERE NOT coalesce(starts_with(experiment_name, 'zendesk'), false)),
summary AS (
  SELECT DISTINCT date, ticket_type, quality, experiment_name FROM st
  WHERE ticket_type IS NOT NULL AND quality IS NOT NULL AND NOT coalesce(starts_with(experiment_name, 'zendesk'), false)
),
daily AS (SELECT DISTINCT date, ticket_type FROM st WHERE date BETWEEN DATE '2025-05-30' AND DATE '2025-06-29')
SELECT 'summary' AS report, count(*) AS row_count FROM summary
UNION ALL SELECT 'daily', count(*) FROM daily
UNION ALL SELECT 'quality', count(DISTINCT quality) FROM st
UNION ALL SELECT 'ticket_types', count(DISTINCT ticket_type) FROM st
UNION ALL SELECT 'experiments', count(*) FROM le
