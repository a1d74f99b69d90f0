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
ev AS (
  SELECT CAST(start_time AS DATE) AS date,
    CASE WHEN list_contains(json_keys(inj), 'ticket_id') THEN
           CASE WHEN json_type(inj, '$.ticket_id') IN ('BIGINT', 'UBIGINT')
                  OR (json_type(inj, '$.ticket_id') = 'VARCHAR'
                      AND regexp_full_match(json_extract_string(inj, '$.ticket_id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(inj, '$.ticket_id') AS BIGINT) END
         WHEN json_type(inj, '$.ticket') = 'OBJECT' THEN
           CASE WHEN json_type(inj, '$.ticket.id') IN ('BIGINT', 'UBIGINT')
                  OR (json_type(inj, '$.ticket.id') = 'VARCHAR'
                      AND regexp_full_match(json_extract_string(inj, '$.ticket.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(inj, '$.ticket.id') AS BIGINT) END
    END AS ticket_id,
    CASE WHEN NOT list_contains(json_keys(inj), 'ticket_id') AND json_type(inj, '$.ticket') = 'OBJECT'
         THEN json_extract_string(inj, '$.ticket.type') END AS ticket_type,
    CASE WHEN json_extract_string(outj, '$.quality') = 'copy_paste' THEN 'high_quality'
         ELSE json_extract_string(outj, '$.quality') END AS quality,
    json_extract_string(outj, '$.comment') AS comment,
    TRY_CAST(json_extract_string(outj, '$.score') AS DOUBLE) AS score,
    json_extract_string(metj, '$.experiment') AS experiment_name,
    id AS run_id,
    start_time,
    'detailed_similarity_evaluator' AS evaluation_key
  FROM parsed
  WHERE project = 'evaluators' AND start_time IS NOT NULL
    AND name = 'detailed_similarity_evaluator'
    AND len(json_keys(outj)) > 0
    AND NOT coalesce(starts_with(json_extract_string(metj, '$.experiment'), 'zendesk'), false)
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
st AS (SELECT * FROM evaluations WHERE store = 'primary'),
missing AS (SELECT date FROM tg WHERE date NOT IN (SELECT date FROM st)),
loaded AS (
  SELECT ev.date, count(DISTINCT ev.run_id) AS n FROM ev
  WHERE ev.date IN (SELECT m.date FROM missing m JOIN diag d USING (date) WHERE d.status = 'processable')
  GROUP BY ev.date
)
SELECT tg.date, tg.date IN (SELECT date FROM missing) AS was_missing, d.status, coalesce(l.n, 0) AS rows_loaded
FROM tg JOIN diag d USING (date) LEFT JOIN loaded l USING (date)
