WITH p AS (SELECT CASE WHEN contains(experiment_name, 'zendesk-evaluation') THEN 'zendesk'
         WHEN contains(experiment_name, 'implementation-evaluation') THEN 'implementation'
         WHEN contains(experiment_name, 'homeowner-pay-evaluation') THEN 'homeowner'
         WHEN contains(experiment_name, 'management-pay-evaluation') THEN 'management'
         ELSE 'other' END AS pattern, experiment_name FROM latest_experiments),
r AS (SELECT pattern, CAST(row_number() OVER (PARTITION BY pattern ORDER BY experiment_name) AS INTEGER) AS position, experiment_name FROM p)
SELECT * FROM r WHERE position <= 5
