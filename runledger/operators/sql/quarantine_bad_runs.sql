WITH c AS (
  SELECT id, start_time,
    CASE WHEN start_time IS NULL THEN 'no_start_time'
         WHEN inputs IS NOT NULL AND NOT (json_valid(inputs) AND coalesce(json_type(CASE WHEN json_valid(inputs) THEN inputs END) = 'OBJECT', false)) THEN 'bad_inputs'
         WHEN outputs IS NOT NULL AND NOT (json_valid(outputs) AND coalesce(json_type(CASE WHEN json_valid(outputs) THEN outputs END) = 'OBJECT', false)) THEN 'bad_outputs'
         WHEN metadata IS NOT NULL AND NOT (json_valid(metadata) AND coalesce(json_type(CASE WHEN json_valid(metadata) THEN metadata END) = 'OBJECT', false)) THEN 'bad_metadata'
    END AS reason
  FROM runs
)
SELECT * FROM c WHERE reason IS NOT NULL
