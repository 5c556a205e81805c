-- Data files the next incremental run must clean.
WITH success AS (
    SELECT source_file, max(CASE WHEN status IN ('ok', 'empty') AND finished_at IS NOT NULL THEN finished_at END) AS last_success_at
    FROM run_log GROUP BY source_file
)
SELECT f.path AS source_file, f.modification_time, s.last_success_at,
       CASE WHEN s.last_success_at IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM tx_files f LEFT JOIN success s ON s.source_file = f.path
WHERE NOT f.is_dir AND ends_with(f.file_name, '.txt')
  AND (s.last_success_at IS NULL OR s.last_success_at < f.modification_time)
