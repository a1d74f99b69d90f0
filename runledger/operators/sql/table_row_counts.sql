SELECT 'evaluations' AS table_name, count(*) AS row_count FROM evaluations WHERE store = 'primary'
UNION ALL SELECT 'latest_experiments', count(*) FROM latest_experiments
