-- uses: valid_logs
SELECT "partition", "offset", encode(source_ip) AS key,
    encode('{' || concat_ws(',',
        '"timestamp":' || to_json(strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')),
        '"source_ip":' || to_json(source_ip),
        '"destination_ip":' || to_json(destination_ip),
        '"source_port":' || to_json(source_port),
        '"destination_port":' || to_json(destination_port),
        '"protocol":' || to_json(protocol),
        '"action":' || to_json(action),
        '"bytes":' || to_json(bytes),
        '"log_level":' || to_json(log_level),
        '"message":' || to_json(message)) || '}') AS value
FROM valid_logs
