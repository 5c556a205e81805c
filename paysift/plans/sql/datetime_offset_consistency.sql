-- Datetime against origin plus offset, per file.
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
typed AS (
    SELECT source_file, CASE WHEN regexp_full_match(regexp_replace(tx_datetime, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(tx_datetime, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS dt, CASE WHEN regexp_full_match(regexp_replace(tx_time_seconds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(regexp_replace(tx_time_seconds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS secs FROM raw_rows
)
SELECT source_file,
       count(*) FILTER (WHERE secs IS NOT NULL)::BIGINT AS with_offset,
       count(*) FILTER (WHERE secs IS NOT NULL AND dt IS NOT NULL AND abs(secs) < 100000000000 AND dt = TIMESTAMP '2021-03-01 00:00:00' + to_seconds(secs))::BIGINT AS consistent,
       count(*) FILTER (WHERE secs IS NOT NULL AND dt IS NOT NULL AND NOT coalesce(abs(secs) < 100000000000 AND dt = TIMESTAMP '2021-03-01 00:00:00' + to_seconds(secs), false))::BIGINT AS inconsistent,
       count(*) FILTER (WHERE secs IS NOT NULL AND dt IS NULL)::BIGINT AS unreadable_datetime
FROM typed GROUP BY source_file
