WITH st AS (SELECT * FROM evaluations WHERE store = 'primary')
SELECT date, experiment_name, count(*) AS eval_count FROM st
WHERE starts_with(experiment_name, 'zendesk') GROUP BY date, experiment_name
