-- Records delivered again by a later file with the same text (one trailing CR ignored).
WITH versions AS (
    SELECT string_split(value, ',')[1] AS tranaction_id,
           CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS value,
           source_file
    FROM tx_lines
    WHERE contains(value, ',')
)
SELECT tranaction_id, value, min(source_file) AS first_file,
       count(DISTINCT source_file)::BIGINT AS files, count(*)::BIGINT AS copies
FROM versions
GROUP BY tranaction_id, value
HAVING count(DISTINCT source_file) >= 2
