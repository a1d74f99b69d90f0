WITH p AS (SELECT CASE WHEN contains(experiment_name, 'zendesk-evaluation') THEN 'zendesk'
         WHEN contains(experiment_name, 'implementation-evaluation') THEN 'implementation'
         WHEN contains(experiment_name, 'homeowner-pay-evaluation') THEN 'homeowner'
         WHEN contains(experiment_name, 'management-pay-evaluation') THEN 'management'
         ELSE 'other' END AS pattern FROM latest_experiments)
SELECT pattern, count(*) AS row_count, CAST(greatest(count(*) - 5, 0) AS BIGINT) AS hidden FROM p GROUP BY pattern
