-- uses: _clean_history
SELECT date_trunc('hour', detected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, threat_type,
    count(*) AS threats, avg(risk_score) AS mean_score
FROM _clean_history
GROUP BY ALL
