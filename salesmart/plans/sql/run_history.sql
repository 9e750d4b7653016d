-- One history row per run, folded from its distinct events.
WITH ev AS (SELECT DISTINCT * FROM load_events),
stage AS (
  SELECT load_id, dag_id, task_id FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY kind <> 'start', event_time, event_id) AS rn FROM ev
  ) x WHERE rn = 1
),
starts AS (SELECT load_id, min(event_time) AS start_time FROM ev WHERE kind = 'start' GROUP BY load_id),
ends AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY event_time DESC, event_id DESC) AS rn
    FROM ev WHERE kind = 'end'
  ) x WHERE rn = 1
)
SELECT s.load_id, s.dag_id, s.task_id, st.start_time, e.event_time AS end_time,
       coalesce(e.status, 'in_progress') AS status,
       CASE WHEN e.status = 'failed' THEN NULL ELSE e.row_count END AS row_count,
       CASE WHEN e.status = 'failed' THEN e.message END AS error_message
FROM stage s LEFT JOIN starts st USING (load_id) LEFT JOIN ends e USING (load_id)
