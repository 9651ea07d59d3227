-- uses: error_rows
SELECT * EXCLUDE (table_suffix, loaded_at) FROM error_rows
