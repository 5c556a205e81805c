-- Count, mean, sample deviation, min and max of each numeric analysis column.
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
analysis AS (
    SELECT source_file, line_no,
           CASE WHEN regexp_full_match(regexp_replace(tranaction_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(tranaction_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS tranaction_id,
           tx_datetime,
           CASE WHEN regexp_full_match(regexp_replace(customer_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(customer_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(regexp_replace(CASE WHEN terminal_id = '' THEN '-1' ELSE terminal_id END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(CASE WHEN terminal_id = '' THEN '-1' ELSE terminal_id END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS terminal_id,
           CASE WHEN regexp_full_match(regexp_replace(tx_amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS tx_amount,
           CASE WHEN regexp_full_match(regexp_replace(tx_time_seconds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(tx_time_seconds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS tx_time_seconds,
           CASE WHEN regexp_full_match(regexp_replace(tx_time_days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(tx_time_days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS tx_time_days,
           CASE WHEN regexp_full_match(regexp_replace(tx_fraud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(tx_fraud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS tx_fraud,
           CASE WHEN regexp_full_match(regexp_replace(tx_fraud_scenario, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(tx_fraud_scenario, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS tx_fraud_scenario
    FROM raw_rows
)
SELECT 'tranaction_id' AS column, count(tranaction_id)::BIGINT AS count, avg(tranaction_id::DOUBLE) AS mean, stddev_samp(tranaction_id::DOUBLE) AS stddev, min(tranaction_id)::DOUBLE AS min, max(tranaction_id)::DOUBLE AS max FROM analysis
UNION ALL
SELECT 'customer_id' AS column, count(customer_id)::BIGINT AS count, avg(customer_id::DOUBLE) AS mean, stddev_samp(customer_id::DOUBLE) AS stddev, min(customer_id)::DOUBLE AS min, max(customer_id)::DOUBLE AS max FROM analysis
UNION ALL
SELECT 'terminal_id' AS column, count(terminal_id)::BIGINT AS count, avg(terminal_id::DOUBLE) AS mean, stddev_samp(terminal_id::DOUBLE) AS stddev, min(terminal_id)::DOUBLE AS min, max(terminal_id)::DOUBLE AS max FROM analysis
UNION ALL
SELECT 'tx_amount' AS column, count(tx_amount)::BIGINT AS count, avg(tx_amount::DOUBLE) AS mean, stddev_samp(tx_amount::DOUBLE) AS stddev, min(tx_amount)::DOUBLE AS min, max(tx_amount)::DOUBLE AS max FROM analysis
UNION ALL
SELECT 'tx_time_seconds' AS column, count(tx_time_seconds)::BIGINT AS count, avg(tx_time_seconds::DOUBLE) AS mean, stddev_samp(tx_time_seconds::DOUBLE) AS stddev, min(tx_time_seconds)::DOUBLE AS min, max(tx_time_seconds)::DOUBLE AS max FROM analysis
UNION ALL
SELECT 'tx_time_days' AS column, count(tx_time_days)::BIGINT AS count, avg(tx_time_days::DOUBLE) AS mean, stddev_samp(tx_time_days::DOUBLE) AS stddev, min(tx_time_days)::DOUBLE AS min, max(tx_time_days)::DOUBLE AS max FROM analysis
UNION ALL
SELECT 'tx_fraud' AS column, count(tx_fraud)::BIGINT AS count, avg(tx_fraud::DOUBLE) AS mean, stddev_samp(tx_fraud::DOUBLE) AS stddev, min(tx_fraud)::DOUBLE AS min, max(tx_fraud)::DOUBLE AS max FROM analysis
UNION ALL
SELECT 'tx_fraud_scenario' AS column, count(tx_fraud_scenario)::BIGINT AS count, avg(tx_fraud_scenario::DOUBLE) AS mean, stddev_samp(tx_fraud_scenario::DOUBLE) AS stddev, min(tx_fraud_scenario)::DOUBLE AS min, max(tx_fraud_scenario)::DOUBLE AS max FROM analysis
