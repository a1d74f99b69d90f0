SELECT * FROM runs
WHERE project = 'evaluators' AND CAST(start_time AS DATE) IN (SELECT date FROM target_dates)
