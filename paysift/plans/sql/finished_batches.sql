-- Current state per file of the run log.
WITH entries AS (SELECT DISTINCT run_id, source_file, status, started_at, finished_at FROM run_log),
success AS (
    SELECT source_file, max(CASE WHEN status IN ('ok', 'empty') AND finished_at IS NOT NULL THEN finished_at END) AS last_success_at
    FROM entries GROUP BY source_file
)
SELECT e.source_file, count(DISTINCT e.run_id)::BIGINT AS runs,
       (SELECT status FROM entries x WHERE x.source_file = e.source_file
        ORDER BY started_at DESC, finished_at IS NULL, finished_at DESC NULLS LAST, status LIMIT 1) AS last_status,
       max(s.last_success_at) AS last_success_at
FROM entries e JOIN success s USING (source_file) GROUP BY e.source_file
