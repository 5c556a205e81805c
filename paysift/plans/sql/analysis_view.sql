-- Every raw row typed for analysis.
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
SELECT source_file, line_no, tranaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario FROM analysis
