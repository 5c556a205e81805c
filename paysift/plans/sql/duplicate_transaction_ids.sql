-- Ids on two or more raw rows.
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
SELECT tranaction_id, count(*)::BIGINT AS rows, count(DISTINCT source_file)::BIGINT AS files,
       count(DISTINCT CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END)::BIGINT AS versions
FROM raw_rows GROUP BY tranaction_id HAVING count(*) >= 2
