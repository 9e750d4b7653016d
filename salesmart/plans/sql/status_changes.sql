-- Every status event of every run, copies of an event counted once.
SELECT DISTINCT event_id AS load_status_id, load_id, event_time AS status_time, status, message
FROM load_events
WHERE kind = 'status'
