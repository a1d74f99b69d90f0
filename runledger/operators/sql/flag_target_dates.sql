WITH stores AS (
  SELECT store, 'evaluations' AS source, date, experiment_name FROM evaluations
  UNION ALL
  SELECT store, 'ticket_evaluations' AS source, date, experiment_name FROM ticket_evaluations
),
m AS (SELECT store, date, count(*) AS row_count FROM stores
      WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30' GROUP BY store, date)
SELECT store, date, row_count, date IN (SELECT date FROM target_dates) AS is_target FROM m
