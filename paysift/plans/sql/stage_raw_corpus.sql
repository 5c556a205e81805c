-- Lines of delivered data files.
SELECT l.source_file, l.line_no, l.value FROM tx_lines l
WHERE l.source_file IN (SELECT path FROM tx_files WHERE NOT is_dir AND ends_with(file_name, '.txt'))
