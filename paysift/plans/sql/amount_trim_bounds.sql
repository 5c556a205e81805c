-- Exact per-file 5% and 95% amount points of raw rows with a terminal.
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
amts AS (
    SELECT source_file, CASE WHEN terminal_id IS NOT NULL AND terminal_id <> '' THEN CASE WHEN regexp_full_match(regexp_replace(tx_amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END END AS amount FROM raw_rows
),
ranked AS (
    SELECT source_file, amount,
           row_number() OVER (PARTITION BY source_file ORDER BY amount NULLS LAST) AS rk,
           count(amount) OVER (PARTITION BY source_file) AS n
    FROM amts
)
SELECT source_file, max(n)::BIGINT AS n,
       max(CASE WHEN amount IS NOT NULL AND rk = greatest((5 * n + 99) // 100, 1) THEN amount END) AS lower,
       max(CASE WHEN amount IS NOT NULL AND rk = greatest((95 * n + 99) // 100, 1) THEN amount END) AS upper
FROM ranked GROUP BY source_file
