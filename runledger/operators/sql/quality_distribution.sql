WITH st AS (SELECT * FROM evaluations WHERE store = 'primary'),
c AS (SELECT quality, count(*) AS eval_count FROM st WHERE quality IS NOT NULL GROUP BY quality),
t AS (SELECT sum(eval_count) AS n FROM c)
SELECT quality, eval_count, CAST((20000 * eval_count + n) // (2 * n) AS DOUBLE) / 100 AS percentage
FROM c, t ORDER BY eval_count DESC, quality
