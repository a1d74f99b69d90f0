SELECT store, run_id, count(*) AS copies,
  count(DISTINCT (quality, score)) AS distinct_verdicts, min(created_at) AS first_created, max(created_at) AS last_created
FROM evaluations GROUP BY store, run_id HAVING count(*) >= 2
