WITH st AS (SELECT * FROM evaluations WHERE store = 'primary')
SELECT max(date) AS latest_date FROM st
