WITH st AS (SELECT * FROM evaluations WHERE store = 'primary'),
d AS (SELECT DISTINCT ticket_type FROM st WHERE ticket_type IS NOT NULL)
SELECT CAST(1 AS INTEGER) AS position, 'All' AS option
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY ticket_type) AS INTEGER), ticket_type FROM d
