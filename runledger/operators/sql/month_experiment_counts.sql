WITH stores AS (
  SELECT store, 'evaluations' AS source, date, experiment_name FROM evaluations
  UNION ALL
  SELECT store, 'ticket_evaluations' AS source, date, experiment_name FROM ticket_evaluations
)
SELECT store, date, experiment_name, count(*) AS row_count FROM stores
WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
  AND (source <> 'ticket_evaluations' OR experiment_name IS NOT NULL)
GROUP BY store, date, experiment_name
