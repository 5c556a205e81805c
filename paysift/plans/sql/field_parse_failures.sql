-- Missing, empty and unparsable values per file and field.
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
SELECT source_file, 'tranaction_id' AS field, count(*) FILTER (WHERE tranaction_id IS NULL)::BIGINT AS missing, count(*) FILTER (WHERE tranaction_id = '')::BIGINT AS empty, count(*) FILTER (WHERE tranaction_id <> '' AND (CASE WHEN regexp_full_match(regexp_replace(tranaction_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(tranaction_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)::BIGINT AS unparsable FROM raw_rows GROUP BY source_file
UNION ALL
SELECT source_file, 'tx_datetime' AS field, count(*) FILTER (WHERE tx_datetime IS NULL)::BIGINT AS missing, count(*) FILTER (WHERE tx_datetime = '')::BIGINT AS empty, count(*) FILTER (WHERE tx_datetime <> '' AND (CASE WHEN regexp_full_match(regexp_replace(tx_datetime, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(tx_datetime, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END) IS NULL)::BIGINT AS unparsable FROM raw_rows GROUP BY source_file
UNION ALL
SELECT source_file, 'customer_id' AS field, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS missing, count(*) FILTER (WHERE customer_id = '')::BIGINT AS empty, count(*) FILTER (WHERE customer_id <> '' AND (CASE WHEN regexp_full_match(regexp_replace(customer_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(customer_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)::BIGINT AS unparsable FROM raw_rows GROUP BY source_file
UNION ALL
SELECT source_file, 'terminal_id' AS field, count(*) FILTER (WHERE terminal_id IS NULL)::BIGINT AS missing, count(*) FILTER (WHERE terminal_id = '')::BIGINT AS empty, count(*) FILTER (WHERE terminal_id <> '' AND (CASE WHEN regexp_full_match(regexp_replace(terminal_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(terminal_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)::BIGINT AS unparsable FROM raw_rows GROUP BY source_file
UNION ALL
SELECT source_file, 'tx_amount' AS field, count(*) FILTER (WHERE tx_amount IS NULL)::BIGINT AS missing, count(*) FILTER (WHERE tx_amount = '')::BIGINT AS empty, count(*) FILTER (WHERE tx_amount <> '' AND (CASE WHEN regexp_full_match(regexp_replace(tx_amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(tx_amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL)::BIGINT AS unparsable FROM raw_rows GROUP BY source_file
UNION ALL
SELECT source_file, 'tx_time_seconds' AS field, count(*) FILTER (WHERE tx_time_seconds IS NULL)::BIGINT AS missing, count(*) FILTER (WHERE tx_time_seconds = '')::BIGINT AS empty, count(*) FILTER (WHERE tx_time_seconds <> '' AND (CASE WHEN regexp_full_match(regexp_replace(tx_time_seconds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(tx_time_seconds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)::BIGINT AS unparsable FROM raw_rows GROUP BY source_file
UNION ALL
SELECT source_file, 'tx_time_days' AS field, count(*) FILTER (WHERE tx_time_days IS NULL)::BIGINT AS missing, count(*) FILTER (WHERE tx_time_days = '')::BIGINT AS empty, count(*) FILTER (WHERE tx_time_days <> '' AND (CASE WHEN regexp_full_match(regexp_replace(tx_time_days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(tx_time_days, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)::BIGINT AS unparsable FROM raw_rows GROUP BY source_file
UNION ALL
SELECT source_file, 'tx_fraud' AS field, count(*) FILTER (WHERE tx_fraud IS NULL)::BIGINT AS missing, count(*) FILTER (WHERE tx_fraud = '')::BIGINT AS empty, count(*) FILTER (WHERE tx_fraud <> '' AND (CASE WHEN regexp_full_match(regexp_replace(tx_fraud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(tx_fraud, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)::BIGINT AS unparsable FROM raw_rows GROUP BY source_file
UNION ALL
SELECT source_file, 'tx_fraud_scenario' AS field, count(*) FILTER (WHERE tx_fraud_scenario IS NULL)::BIGINT AS missing, count(*) FILTER (WHERE tx_fraud_scenario = '')::BIGINT AS empty, count(*) FILTER (WHERE tx_fraud_scenario <> '' AND (CASE WHEN regexp_full_match(regexp_replace(tx_fraud_scenario, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(tx_fraud_scenario, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS SMALLINT) END) IS NULL)::BIGINT AS unparsable FROM raw_rows GROUP BY source_file
