WITH tg AS (SELECT DISTINCT date FROM target_dates),
st AS (SELECT * FROM evaluations WHERE store = 'primary')
SELECT date FROM tg WHERE date IN (SELECT date FROM st)
