-- Rows outside the 30-day window of their file.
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
windowed AS (
    SELECT r.source_file, r.line_no, CASE WHEN regexp_full_match(regexp_replace(r.tx_datetime, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(r.tx_datetime, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS tx_datetime,
           CASE WHEN regexp_full_match(regexp_extract(r.source_file, '[^/]*$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}\.txt')
                THEN try_strptime(left(regexp_extract(r.source_file, '[^/]*$'), 10), '%Y-%m-%d') END AS window_start
    FROM raw_rows r
)
SELECT source_file, line_no, tx_datetime, window_start,
       CASE WHEN tx_datetime < window_start THEN 'before' ELSE 'after' END AS position,
       CASE WHEN tx_datetime < window_start THEN (epoch_us(window_start) - epoch_us(tx_datetime)) // 3600000000
            ELSE (epoch_us(tx_datetime) - epoch_us(window_start + INTERVAL 30 DAY)) // 3600000000 END::BIGINT AS hours_outside
FROM windowed
WHERE tx_datetime IS NOT NULL AND window_start IS NOT NULL
  AND (tx_datetime < window_start OR tx_datetime >= window_start + INTERVAL 30 DAY)
