SELECT date,
  coalesce(nullif(regexp_extract(experiment_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), ''), strftime(date, '%Y-%m-%d')) AS display_date,
  experiment_type, experiment_name, run_count, strftime(updated_at, '%Y-%m-%d %H:%M') AS updated
FROM latest_experiments WHERE NOT coalesce(starts_with(experiment_name, 'zendesk'), false)
ORDER BY date DESC, experiment_type NULLS FIRST
