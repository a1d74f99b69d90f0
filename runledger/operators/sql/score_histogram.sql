WITH st AS (SELECT * FROM evaluations WHERE store = 'primary')
SELECT ticket_type,
  CAST(CASE WHEN score < 0 THEN -1 WHEN score > 1 THEN 10 WHEN score = 1 THEN 9 ELSE floor(score * 10) END AS INTEGER) AS bucket,
  count(*) AS eval_count
FROM st WHERE score IS NOT NULL GROUP BY 1, 2
