WITH st AS (SELECT * FROM evaluations WHERE store = 'primary'),
c AS (SELECT ticket_type, count(*) AS eval_count FROM st WHERE ticket_type IS NOT NULL GROUP BY ticket_type),
t AS (SELECT sum(eval_count) AS n FROM c)
SELECT ticket_type, eval_count, CAST((20000 * eval_count + n) // (2 * n) AS DOUBLE) / 100 AS percentage
FROM c, t ORDER BY eval_count DESC, ticket_type
