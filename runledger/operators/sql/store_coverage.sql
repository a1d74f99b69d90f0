WITH stores AS (
  SELECT store, 'evaluations' AS source, date, experiment_name FROM evaluations
  UNION ALL
  SELECT store, 'ticket_evaluations' AS source, date, experiment_name FROM ticket_evaluations
),
tg AS (SELECT DISTINCT date FROM target_dates),
sd AS (SELECT DISTINCT store, date FROM stores),
n AS (SELECT count(*) AS n FROM tg)
SELECT store,
  count(*) FILTER (WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30') AS dates_with_data,
  count(*) FILTER (WHERE date IN (SELECT date FROM tg)) AS targets_found,
  CAST(max(n.n) - count(*) FILTER (WHERE date IN (SELECT date FROM tg)) AS BIGINT) AS targets_missing
FROM sd, n GROUP BY store
