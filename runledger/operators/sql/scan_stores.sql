WITH stores AS (
  SELECT store, 'evaluations' AS source, date, experiment_name FROM evaluations
  UNION ALL
  SELECT store, 'ticket_evaluations' AS source, date, experiment_name FROM ticket_evaluations
)
SELECT * FROM stores
