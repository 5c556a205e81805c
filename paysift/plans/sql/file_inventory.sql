-- Non-directory entries under raw/.
SELECT path, file_name, length, modification_time FROM tx_files WHERE NOT is_dir AND starts_with(path, 'raw/')
