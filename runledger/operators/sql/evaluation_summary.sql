WITH st AS (SELECT * FROM evaluations WHERE store = 'primary')
SELECT date, ticket_type, quality, experiment_name, count(*) AS eval_count, avg(score) AS avg_score
FROM st WHERE ticket_type IS NOT NULL AND quality IS NOT NULL
GROUP BY date, ticket_type, quality, experiment_name
ORDER BY date DESC, ticket_type, quality
