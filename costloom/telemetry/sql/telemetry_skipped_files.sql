-- uses: archive_lines
SELECT
    fleet_id,
    file_path,
    CASE
        WHEN NOT regexp_matches(file_path, '(^|/)\d{1,18}\.csv$') THEN 'bad_name'
        WHEN header IS NULL THEN 'empty_file'
        WHEN NOT list_has_all(header, wanted_names) THEN 'missing_columns'
        WHEN list_max(list_transform(lines, lambda line: len(line))) > len(header) THEN 'overlong_line'
    END AS reason
FROM archive_lines
WHERE reason IS NOT NULL
