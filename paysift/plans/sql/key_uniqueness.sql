-- Distinct ids against rows per file and overall.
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
)
SELECT source_file, count(*)::BIGINT AS rows, count(DISTINCT tranaction_id)::BIGINT AS distinct_ids,
       count(DISTINCT tranaction_id) = count(*) AS unique
FROM raw_rows GROUP BY source_file
UNION ALL
SELECT NULL, count(*)::BIGINT, count(DISTINCT tranaction_id)::BIGINT, count(DISTINCT tranaction_id) = count(*) FROM raw_rows
