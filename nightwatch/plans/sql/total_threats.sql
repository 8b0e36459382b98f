SELECT count(DISTINCT threat_id) AS total_threats FROM threat_history
