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
f AS (
  SELECT *,
    start_time >= TIMESTAMP '2025-03-03 00:00:00' AND start_time < TIMESTAMP '2025-06-30 00:00:00' AS in_range,
    name = 'detailed_similarity_evaluator' AND coalesce(len(json_keys(outj)) > 0, false) AS acc,
    json_extract_string(metj, '$.experiment') AS exp
  FROM parsed WHERE project = 'evaluators'
)
SELECT count(*) AS rows_read,
  count(*) FILTER (WHERE start_time IS NULL) AS undated,
  count(*) FILTER (WHERE in_range) AS in_range,
  count(*) FILTER (WHERE in_range AND acc) AS evaluator_with_outputs,
  count(*) FILTER (WHERE in_range AND acc AND coalesce(starts_with(exp, 'zendesk'), false)) AS excluded,
  count(*) FILTER (WHERE in_range AND acc AND NOT coalesce(starts_with(exp, 'zendesk'), false)) AS evaluations,
  count(*) FILTER (WHERE in_range AND acc AND NOT coalesce(starts_with(exp, 'zendesk'), false) AND exp <> '') AS experiment_runs,
  count(DISTINCT id) FILTER (WHERE in_range AND acc AND NOT coalesce(starts_with(exp, 'zendesk'), false)) AS distinct_runs
FROM f
