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
)
SELECT r.* FROM runs r
WHERE r.name = 'detailed_similarity_evaluator'
  AND json_valid(r.outputs) AND json_type(CASE WHEN json_valid(r.outputs) THEN r.outputs END) = 'OBJECT'
  AND len(json_keys(CASE WHEN json_valid(r.outputs) THEN r.outputs END)) > 0
