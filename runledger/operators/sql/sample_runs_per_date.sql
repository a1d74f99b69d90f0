WITH parsed0 AS (
  SELECT id, project, name, start_time, outputs,
         CASE WHEN json_valid(inputs) THEN inputs END AS inv,
         CASE WHEN json_valid(outputs) THEN outputs END AS outv,
         CASE WHEN json_valid(metadata) THEN metadata END AS metv
  FROM runs
),
parsed AS (
  SELECT id, project, name, start_time,
         CASE WHEN json_type(inv) = 'OBJECT' THEN inv END AS inj,
         CASE WHEN json_type(outv) = 'OBJECT' THEN outv END AS outj,
         CASE WHEN json_type(metv) = 'OBJECT' THEN metv END AS metj
  FROM parsed0
),
tg AS (SELECT DISTINCT date FROM target_dates),
scoped AS (
  SELECT p.* FROM parsed p
  WHERE p.project = 'evaluators' AND CAST(p.start_time AS DATE) IN (SELECT date FROM tg)
),
d AS (
  SELECT DISTINCT id AS run_id, start_time, json_extract_string(metj, '$.experiment') AS experiment,
    coalesce(len(json_keys(outj)) > 0, false) AS has_outputs
  FROM scoped WHERE name = 'detailed_similarity_evaluator' AND json_extract_string(metj, '$.experiment') <> ''
),
r AS (
  SELECT CAST(start_time AS DATE) AS date,
    CAST(row_number() OVER (PARTITION BY CAST(start_time AS DATE) ORDER BY start_time DESC, run_id, has_outputs DESC) AS INTEGER) AS position,
    run_id, experiment, has_outputs
  FROM d
)
SELECT * FROM r WHERE position <= 5
