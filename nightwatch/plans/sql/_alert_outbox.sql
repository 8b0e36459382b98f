-- uses: _threats
WITH channels AS (
    SELECT lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel,
        regexp_replace(target, '^\s+|\s+$', '', 'g') AS target, min(coalesce(min_score, 70)) AS min_score
    FROM alert_channels WHERE coalesce(enabled, true)
    GROUP BY 1, 2
),
grouped AS (
    SELECT t.source_ip, t.threat_type,
        to_timestamp((epoch_us(t."timestamp") // 300000000) * 300) AS bucket_start,
        c.channel, c.target, count(*) AS events, CAST(max(t.risk_score) AS INTEGER) AS max_score,
        min(t."timestamp") AS first_seen, max(t."timestamp") AS last_seen
    FROM _threats t JOIN channels c ON t.risk_score >= c.min_score
    GROUP BY ALL
)
SELECT *,
    printf('%s from %s: %d events between %s and %s, max risk %d', threat_type, coalesce(source_ip, 'unknown'),
        events, strftime(first_seen AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'),
        strftime(last_seen AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), max_score) AS payload
FROM grouped
