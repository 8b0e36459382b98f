-- uses: _alert_outbox
SELECT concat_ws('|', source_ip, threat_type, strftime(bucket_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'),
        channel, target) AS alert_id,
    encode(source_ip) AS key,
    encode(json_object('source_ip', source_ip, 'threat_type', threat_type,
        'bucket_start', strftime(bucket_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), 'channel', channel,
        'target', target, 'events', events, 'max_score', max_score)::VARCHAR) AS value
FROM _alert_outbox
