-- Lines repeated verbatim within one file.
SELECT source_file, value, count(*)::BIGINT AS copies, min(line_no) AS first_line_no
FROM tx_lines GROUP BY source_file, value HAVING count(*) >= 2
