-- Bin counts of amount, seconds and days per scenario.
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
),
scored AS (
    SELECT tx_fraud_scenario, tx_amount::DOUBLE AS tx_amount, tx_time_seconds::DOUBLE AS tx_time_seconds, tx_time_days::DOUBLE AS tx_time_days
    FROM analysis WHERE tx_fraud_scenario IS NOT NULL
),
edges AS (
    SELECT min(tx_amount) AS a_lo, max(tx_amount) AS a_hi, min(tx_time_seconds) AS s_lo, max(tx_time_seconds) AS s_hi,
           min(tx_time_days) AS d_lo, max(tx_time_days) AS d_hi FROM scored
),
binned AS (
    SELECT tx_fraud_scenario,
           CASE WHEN tx_amount IS NULL THEN NULL WHEN a_hi = a_lo THEN 1 ELSE least(floor(20 * (tx_amount - a_lo) / (a_hi - a_lo)) + 1, 20) END::INTEGER AS a_bin,
           CASE WHEN tx_time_seconds IS NULL THEN NULL WHEN s_hi = s_lo THEN 1 ELSE least(floor(20 * (tx_time_seconds - s_lo) / (s_hi - s_lo)) + 1, 20) END::INTEGER AS s_bin,
           CASE WHEN tx_time_days IS NULL THEN NULL WHEN d_hi = d_lo THEN 1 ELSE least(floor(20 * (tx_time_days - d_lo) / (d_hi - d_lo)) + 1, 20) END::INTEGER AS d_bin
    FROM scored, edges
)
SELECT 'tx_amount' AS column, tx_fraud_scenario, a_bin AS bin, count(*)::BIGINT AS count FROM binned WHERE a_bin IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'tx_time_seconds' AS column, tx_fraud_scenario, s_bin AS bin, count(*)::BIGINT AS count FROM binned WHERE s_bin IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'tx_time_days' AS column, tx_fraud_scenario, d_bin AS bin, count(*)::BIGINT AS count FROM binned WHERE d_bin IS NOT NULL GROUP BY 2, 3
