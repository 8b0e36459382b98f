-- uses: _clean_history
SELECT * FROM _clean_history
