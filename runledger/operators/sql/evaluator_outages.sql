WITH dated AS (
  SELECT start_time, name = 'detailed_similarity_evaluator' AS own,
    name = 'detailed_similarity_evaluator' AND coalesce(len(json_keys(
      CASE WHEN json_valid(outputs) AND json_type(CASE WHEN json_valid(outputs) THEN outputs END) = 'OBJECT' THEN outputs END)) > 0, false) AS finished
  FROM runs WHERE project = 'evaluators' AND start_time IS NOT NULL
),
gaps AS (
  SELECT start_time AS outage_start, lead(start_time) OVER (ORDER BY start_time) AS outage_end
  FROM (SELECT DISTINCT start_time FROM dated WHERE finished)
)
SELECT outage_start, outage_end, (epoch_us(outage_end) - epoch_us(outage_start)) / 3600000000.0::DOUBLE AS hours,
  (SELECT count(*) FROM dated d WHERE own AND d.start_time > outage_start AND d.start_time < outage_end) AS unfinished_runs,
  (SELECT count(*) FROM dated d WHERE NOT own AND d.start_time > outage_start AND d.start_time < outage_end) AS other_runs
FROM gaps WHERE epoch_us(outage_end) - epoch_us(outage_start) >= 6 * 3600000000
