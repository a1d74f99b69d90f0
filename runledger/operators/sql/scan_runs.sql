SELECT * FROM runs
WHERE project = 'evaluators'
  AND start_time >= TIMESTAMP '2025-03-03 00:00:00' AND start_time < TIMESTAMP '2025-06-30 00:00:00'
