-- Requested against delivered files.
WITH usable AS (
    SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE contains(value, ',')) AS raw_rows,
           count(*) FILTER (WHERE contains(value, ',') AND NOT (f[4] IS NULL OR f[4] = '') AND (CASE WHEN regexp_full_match(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NOT NULL) AS usable_amounts
    FROM (SELECT *, string_split(value, ',') AS f FROM tx_lines) GROUP BY source_file
),
paths AS (
    SELECT source_file FROM file_manifest
    UNION
    SELECT path FROM tx_files WHERE NOT is_dir AND ends_with(file_name, '.txt')
)
SELECT p.source_file,
       p.source_file IN (SELECT source_file FROM file_manifest) AS requested,
       f.path IS NOT NULL AS delivered,
       f.length,
       coalesce(u.lines, 0)::BIGINT AS lines,
       coalesce(u.raw_rows, 0)::BIGINT AS raw_rows,
       CASE WHEN p.source_file IN (SELECT source_file FROM file_manifest) AND f.path IS NULL THEN 'missing'
            WHEN coalesce(u.usable_amounts, 0) = 0 THEN 'empty'
            WHEN p.source_file NOT IN (SELECT source_file FROM file_manifest) THEN 'unrequested'
            ELSE 'ok' END AS status
FROM paths p
LEFT JOIN (SELECT * FROM tx_files WHERE NOT is_dir) f ON f.path = p.source_file
LEFT JOIN usable u USING (source_file)
