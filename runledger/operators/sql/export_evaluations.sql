SELECT id, date, ticket_id, ticket_type, quality, comment, score, experiment_name, run_id, start_time
FROM evaluations
WHERE store = 'primary' AND date BETWEEN DATE '2025-04-01' AND DATE '2025-05-31'
  AND ticket_type = 'homeowner' AND quality = 'low_quality'
  AND NOT coalesce(starts_with(experiment_name, 'zendesk'), false)
