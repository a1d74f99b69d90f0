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
    'detailed_similarity_evaluator' AS evaluation_key,
    json_extract_string(inj, '$.channel') AS channel
  FROM parsed
  WHERE project = 'evaluators' AND start_time IS NOT NULL
    AND name = 'detailed_similarity_evaluator'
    AND len(json_keys(outj)) > 0
    AND NOT coalesce(starts_with(json_extract_string(metj, '$.experiment'), 'zendesk'), false)
)
SELECT date, channel, count(*) AS total,
  count(*) FILTER (WHERE quality = 'high_quality') AS good,
  count(*) FILTER (WHERE quality = 'low_quality') AS bad,
  count(*) FILTER (WHERE quality IN ('skipped', 'unknown')) AS ugly,
  avg(score) AS avg_score
FROM ev GROUP BY date, channel
