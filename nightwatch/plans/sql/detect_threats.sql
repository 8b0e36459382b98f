-- uses: _threats
SELECT * FROM _threats
