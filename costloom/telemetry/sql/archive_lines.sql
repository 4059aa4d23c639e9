SELECT
    fleet_id,
    file_path,
    list_transform(
        list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: trim(line, ' ') <> ''),
        lambda line: list_transform(string_split(line, ';' || chr(9)), lambda field: trim(field, ' '))
    ) AS lines,
    lines[1] AS header,
    ['Timestamp [ms]', 'CPU cores', 'CPU capacity provisioned [MHZ]', 'CPU usage [MHZ]',
     'CPU usage [%]', 'Memory capacity provisioned [KB]', 'Memory usage [KB]',
     'Disk read throughput [KB/s]', 'Disk write throughput [KB/s]',
     'Network received throughput [KB/s]', 'Network transmitted throughput [KB/s]'] AS wanted_names
FROM telemetry_files
