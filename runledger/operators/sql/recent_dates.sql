WITH st AS (SELECT * FROM evaluations WHERE store = 'primary'),
d AS (SELECT DISTINCT date FROM st)
SELECT date, CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS rank FROM d ORDER BY date DESC LIMIT 10
