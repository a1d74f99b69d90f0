WITH st AS (SELECT * FROM evaluations WHERE store = 'primary'),
d AS (SELECT ticket_type, date, count(*) AS total, count(*) FILTER (WHERE quality = 'high_quality') AS good
      FROM st WHERE ticket_type IS NOT NULL GROUP BY 1, 2)
SELECT a.ticket_type, a.date, CAST(sum(b.total) AS BIGINT) AS total_7d, CAST(sum(b.good) AS BIGINT) AS good_7d,
  CAST(sum(b.good) AS DOUBLE) / sum(b.total) AS good_rate_7d
FROM d a JOIN d b ON a.ticket_type = b.ticket_type AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY 1, 2
