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
n AS (SELECT json_extract_string(metj, '$.experiment') AS experiment_name FROM parsed),
c AS (SELECT experiment_name, count(*) AS run_count FROM n WHERE experiment_name IS NOT NULL GROUP BY 1)
SELECT experiment_name,
  CASE WHEN contains(experiment_name, 'implementation') THEN 'implementation'
       WHEN contains(experiment_name, 'homeowner') THEN 'homeowner'
       WHEN contains(experiment_name, 'management') THEN 'management' END AS experiment_type,
  CASE WHEN starts_with(experiment_name, 'management-pay') THEN 'management-pay'
         WHEN starts_with(experiment_name, 'homeowner-pay') THEN 'homeowner-pay'
         WHEN starts_with(experiment_name, 'implementation') THEN 'implementation' END AS family,
  CASE WHEN contains(experiment_name, 'zendesk-evaluation') THEN 'zendesk'
         WHEN contains(experiment_name, 'implementation-evaluation') THEN 'implementation'
         WHEN contains(experiment_name, 'homeowner-pay-evaluation') THEN 'homeowner'
         WHEN contains(experiment_name, 'management-pay-evaluation') THEN 'management'
         ELSE 'other' END AS pattern,
  run_count
FROM c
