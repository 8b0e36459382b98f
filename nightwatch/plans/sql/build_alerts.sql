-- uses: _alert_outbox
SELECT * FROM _alert_outbox
