-- Clean rows of every file, trimmed to the file's exact 5% and 95% amount points.
WITH raw AS (
    SELECT source_file, line_no, string_split(value, ',') AS f
    FROM tx_lines
    WHERE contains(value, ',')
),
trimmed AS (
    SELECT source_file, line_no,
           f[4] IS NULL OR f[4] = '' AS blank_terminal,
           regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_t,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dt_t,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cust_t,
           regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term_t,
           regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amt_t,
           regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS secs_t,
           regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS scen_t
    FROM raw
),
typed AS (
    SELECT source_file, line_no, blank_terminal,
           CASE WHEN regexp_full_match(dt_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(dt_t, '%Y-%m-%d %H:%M:%S') END AS tx_datetime,
           CASE WHEN regexp_full_match(cust_t, '[+-]?[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(regexp_extract(cust_t, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS customer_id,
           CASE WHEN regexp_full_match(term_t, '[+-]?[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(regexp_extract(term_t, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS terminal_id,
           CASE WHEN regexp_full_match(amt_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(amt_t AS DOUBLE) END AS tx_amount,
           CASE WHEN regexp_full_match(secs_t, '[+-]?[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(regexp_extract(secs_t, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS tx_time_seconds,
           CASE WHEN regexp_full_match(scen_t, '[+-]?[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(regexp_extract(scen_t, '^([+-]?[0-9]+)', 1) AS SMALLINT) END AS tx_fraud_scenario,
           CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(regexp_extract(id_t, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS transaction_id
    FROM trimmed
),
amounts AS (
    SELECT source_file, tx_amount,
           row_number() OVER (PARTITION BY source_file ORDER BY tx_amount) AS rk,
           count(*) OVER (PARTITION BY source_file) AS n
    FROM typed
    WHERE NOT blank_terminal AND tx_amount IS NOT NULL
),
bounds AS (
    SELECT source_file,
           max(CASE WHEN rk = greatest((5 * n + 99) // 100, 1) THEN tx_amount END) AS lower,
           max(CASE WHEN rk = greatest((95 * n + 99) // 100, 1) THEN tx_amount END) AS upper
    FROM amounts
    GROUP BY source_file
)
SELECT t.tx_datetime, t.customer_id, t.terminal_id, t.tx_amount, t.tx_time_seconds,
       t.tx_fraud_scenario, t.transaction_id, t.source_file
FROM typed t
JOIN bounds b USING (source_file)
WHERE NOT t.blank_terminal
  AND t.customer_id IS NOT NULL AND t.customer_id <> -999999
  AND t.tx_amount BETWEEN b.lower AND b.upper
