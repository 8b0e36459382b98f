-- uses: _threats
WITH ordered AS (
    SELECT *, CASE WHEN epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER w <= 300000000 THEN 0 ELSE 1 END AS starts
    FROM _threats
    WINDOW w AS (PARTITION BY source_ip, threat_type ORDER BY epoch_us("timestamp"))
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY source_ip, threat_type ORDER BY epoch_us("timestamp"), starts DESC
                                ROWS UNBOUNDED PRECEDING) AS incident
    FROM ordered
)
SELECT source_ip, threat_type, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS events,
    max(risk_score) AS max_score
FROM numbered GROUP BY source_ip, threat_type, incident
