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
xr AS (
  SELECT date,
    CASE WHEN contains(experiment_name, 'implementation') THEN 'implementation'
         WHEN contains(experiment_name, 'homeowner') THEN 'homeowner'
         WHEN contains(experiment_name, 'management') THEN 'management' END AS experiment_type,
    experiment_name, start_time, run_id
  FROM ev WHERE experiment_name <> '' AND date BETWEEN DATE '2025-03-03' AND DATE '2025-06-29'
),
fam AS (SELECT *, CASE WHEN starts_with(experiment_name, 'management-pay') THEN 'management-pay'
         WHEN starts_with(experiment_name, 'homeowner-pay') THEN 'homeowner-pay'
         WHEN starts_with(experiment_name, 'implementation') THEN 'implementation' END AS family FROM xr),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, family ORDER BY start_time DESC, run_id) AS rn
  FROM fam WHERE family IS NOT NULL
),
counts AS (SELECT experiment_name, count(DISTINCT run_id) AS run_count FROM xr GROUP BY experiment_name),
w AS (
  SELECT r.date, r.family, r.experiment_type, r.experiment_name, r.start_time, c.run_count,
    TIMESTAMP '2025-06-30 12:00:00' AS updated_at
  FROM ranked r JOIN counts c USING (experiment_name) WHERE r.rn = 1
),
s AS (
  SELECT date, experiment_type, experiment_name, start_time, run_count, updated_at,
    CASE WHEN starts_with(experiment_name, 'management-pay') THEN 'management-pay'
         WHEN starts_with(experiment_name, 'homeowner-pay') THEN 'homeowner-pay'
         WHEN starts_with(experiment_name, 'implementation') THEN 'implementation' END AS family
  FROM latest_experiments
),
contested AS (SELECT s.* FROM s SEMI JOIN w ON s.date = w.date AND s.family = w.family),
untouched AS (SELECT s.* FROM s ANTI JOIN w ON s.date = w.date AND s.family = w.family),
cand AS (
  SELECT date, experiment_type, experiment_name, start_time, run_count, updated_at, family, 0 AS is_new FROM contested
  UNION ALL
  SELECT date, experiment_type, experiment_name, start_time, run_count, updated_at, family, 1 FROM w
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY date, family
    ORDER BY start_time DESC, is_new DESC, updated_at DESC, experiment_name) AS rn
  FROM cand
)
SELECT date, experiment_type, experiment_name, start_time, run_count, updated_at FROM untouched
UNION ALL
SELECT date, experiment_type, experiment_name, start_time, run_count, updated_at FROM best WHERE rn = 1
