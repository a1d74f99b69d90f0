SELECT experiment_type, count(*) AS row_count FROM latest_experiments
WHERE NOT coalesce(starts_with(experiment_name, 'zendesk'), false) AND experiment_type IS NOT NULL
GROUP BY experiment_type ORDER BY row_count DESC, experiment_type
