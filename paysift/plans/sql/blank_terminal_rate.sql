-- Empty terminal fields per file and overall.
WITH raw_rows AS (
    SELECT source_file, line_no, value,
           string_split(value, ',')[1] AS tranaction_id,
           string_split(value, ',')[2] AS tx_datetime,
           string_split(value, ',')[3] AS customer_id,
           string_split(value, ',')[4] AS terminal_id,
           string_split(value, ',')[5] AS tx_amount,
           string_split(value, ',')[6] AS tx_time_seconds,
           string_split(value, ',')[7] AS tx_time_days,
           string_split(value, ',')[8] AS tx_fraud,
           string_split(value, ',')[9] AS tx_fraud_scenario
    FROM tx_lines
    WHERE contains(value, ',')
),
per_file AS (
    SELECT source_file, count(*)::BIGINT AS rows, count(*) FILTER (WHERE terminal_id = '')::BIGINT AS matches FROM raw_rows GROUP BY source_file
),
both_levels AS (
    SELECT * FROM per_file
    UNION ALL
    SELECT NULL, sum(rows)::BIGINT, sum(matches)::BIGINT FROM per_file
)
SELECT source_file, rows, matches, CASE WHEN rows > 0 THEN ((2000000 * matches + rows) // (2 * rows)) / 10000.0 END AS percent, CASE WHEN matches > 0 THEN rows // matches END AS one_in FROM both_levels
