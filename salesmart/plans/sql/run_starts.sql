-- One row per run with a start event: stage and time of its earliest start.
SELECT load_id, dag_id, task_id, event_time AS start_time, 'in_progress' AS status
FROM (
  SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY event_time, event_id) AS rn
  FROM (SELECT DISTINCT * FROM load_events) e
  WHERE kind = 'start'
) s
WHERE rn = 1
