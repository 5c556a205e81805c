-- Raw field statistics with text min and max.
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
SELECT 'tranaction_id' AS column, count(tranaction_id)::BIGINT AS count, avg(CASE WHEN regexp_full_match(regexp_replace(tranaction_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tranaction_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(regexp_replace(tranaction_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tranaction_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS stddev, min(tranaction_id) AS min, max(tranaction_id) AS max FROM raw_rows
UNION ALL
SELECT 'tx_datetime' AS column, count(tx_datetime)::BIGINT AS count, avg(CASE WHEN regexp_full_match(regexp_replace(tx_datetime, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_datetime, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(regexp_replace(tx_datetime, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_datetime, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS stddev, min(tx_datetime) AS min, max(tx_datetime) AS max FROM raw_rows
UNION ALL
SELECT 'customer_id' AS column, count(customer_id)::BIGINT AS count, avg(CASE WHEN regexp_full_match(regexp_replace(customer_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(customer_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(regexp_replace(customer_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(customer_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS stddev, min(customer_id) AS min, max(customer_id) AS max FROM raw_rows
UNION ALL
SELECT 'terminal_id' AS column, count(terminal_id)::BIGINT AS count, avg(CASE WHEN regexp_full_match(regexp_replace(terminal_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(terminal_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(regexp_replace(terminal_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(terminal_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS stddev, min(terminal_id) AS min, max(terminal_id) AS max FROM raw_rows
UNION ALL
SELECT 'tx_amount' AS column, count(tx_amount)::BIGINT AS count, avg(CASE WHEN regexp_full_match(regexp_replace(tx_amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(regexp_replace(tx_amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS stddev, min(tx_amount) AS min, max(tx_amount) AS max FROM raw_rows
UNION ALL
SELECT 'tx_time_seconds' AS column, count(tx_time_seconds)::BIGINT AS count, avg(CASE WHEN regexp_full_match(regexp_replace(tx_time_seconds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_time_seconds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(regexp_replace(tx_time_seconds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_time_seconds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS stddev, min(tx_time_seconds) AS min, max(tx_time_seconds) AS max FROM raw_rows
UNION ALL
SELECT 'tx_time_days' AS column, count(tx_time_days)::BIGINT AS count, avg(CASE WHEN regexp_full_match(regexp_replace(tx_time_days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_time_days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(regexp_replace(tx_time_days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_time_days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS stddev, min(tx_time_days) AS min, max(tx_time_days) AS max FROM raw_rows
UNION ALL
SELECT 'tx_fraud' AS column, count(tx_fraud)::BIGINT AS count, avg(CASE WHEN regexp_full_match(regexp_replace(tx_fraud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_fraud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(regexp_replace(tx_fraud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_fraud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS stddev, min(tx_fraud) AS min, max(tx_fraud) AS max FROM raw_rows
UNION ALL
SELECT 'tx_fraud_scenario' AS column, count(tx_fraud_scenario)::BIGINT AS count, avg(CASE WHEN regexp_full_match(regexp_replace(tx_fraud_scenario, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_fraud_scenario, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN regexp_full_match(regexp_replace(tx_fraud_scenario, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_fraud_scenario, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS stddev, min(tx_fraud_scenario) AS min, max(tx_fraud_scenario) AS max FROM raw_rows
