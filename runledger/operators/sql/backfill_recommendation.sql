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
per_date AS (
  SELECT CAST(start_time AS DATE) AS date,
    count(*) AS total_runs,
    count(*) FILTER (WHERE name = 'detailed_similarity_evaluator') AS detailed_eval_runs,
    count(*) FILTER (WHERE name = 'detailed_similarity_evaluator' AND len(json_keys(outj)) > 0) AS detailed_with_outputs
  FROM scoped GROUP BY 1
),
names AS (
  SELECT DISTINCT CAST(start_time AS DATE) AS date, json_extract_string(metj, '$.experiment') AS experiment_name
  FROM scoped
  WHERE name = 'detailed_similarity_evaluator' AND json_extract_string(metj, '$.experiment') <> ''
),
name_sets AS (
  SELECT date, count(*) AS unique_experiments, string_agg(experiment_name, ', ' ORDER BY experiment_name) AS experiment_names
  FROM names GROUP BY date
),
funnel AS (
  SELECT tg.date,
    coalesce(p.total_runs, 0) AS total_runs,
    coalesce(p.detailed_eval_runs, 0) AS detailed_eval_runs,
    coalesce(p.detailed_with_outputs, 0) AS detailed_with_outputs,
    coalesce(n.unique_experiments, 0) AS unique_experiments,
    coalesce(n.experiment_names, '') AS experiment_names
  FROM tg LEFT JOIN per_date p ON p.date = tg.date LEFT JOIN name_sets n ON n.date = tg.date
),
diag AS (
  SELECT date,
    CASE WHEN detailed_eval_runs = 0 THEN 'no_runs'
         WHEN detailed_with_outputs = 0 THEN 'no_outputs'
         WHEN unique_experiments = 0 THEN 'no_experiments'
         ELSE 'processable' END AS status
  FROM funnel
),
c AS (SELECT
  count(*) FILTER (WHERE status = 'processable') AS processable,
  count(*) FILTER (WHERE status = 'no_outputs') AS no_outputs,
  count(*) FILTER (WHERE status = 'no_runs') AS no_runs,
  count(*) FILTER (WHERE status = 'no_experiments') AS no_experiments
  FROM diag)
SELECT CASE WHEN processable > 0 THEN 'check_ingest' WHEN no_outputs > 0 THEN 'wait_for_outputs'
            WHEN no_runs > 0 THEN 'check_evaluator' END AS recommendation,
  processable, no_outputs, no_runs, no_experiments
FROM c
