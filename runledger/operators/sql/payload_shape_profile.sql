WITH cols AS (
  SELECT 'inputs' AS column_name, inputs AS v FROM runs
  UNION ALL SELECT 'outputs', outputs FROM runs
  UNION ALL SELECT 'metadata', metadata FROM runs
),
valid AS (SELECT column_name, v, CASE WHEN json_valid(v) THEN v END AS j FROM cols),
shaped AS (
  SELECT column_name,
    CASE WHEN v IS NULL THEN 'null'
         WHEN j IS NULL THEN 'invalid'
         WHEN json_type(j) = 'OBJECT' THEN array_to_string(list_sort(list_distinct(json_keys(j))), ',')
         WHEN json_type(j) = 'ARRAY' THEN 'array'
         ELSE 'scalar' END AS shape
  FROM valid
)
SELECT column_name, shape, count(*) AS row_count FROM shaped GROUP BY column_name, shape
