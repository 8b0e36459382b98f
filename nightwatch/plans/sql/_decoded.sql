-- uses: _distinct_records
SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp,
    CASE
            WHEN key IS NULL THEN NULL
            WHEN try(decode(key)) IS NOT NULL THEN decode(key)
            ELSE decode(unhex(array_to_string(list_transform(
                regexp_extract_all(hex(key),
                    '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]'
                    || '|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]'
                    || '|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]'
                    || '|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]'
                    || '|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]'
                    || '|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?'
                    || '|..'),
                lambda t: CASE WHEN regexp_full_match(t,
                    '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]'
                    || '|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]'
                    || '|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]'
                    || '|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), '')))
        END AS log_key,
    CASE
            WHEN value IS NULL THEN NULL
            WHEN try(decode(value)) IS NOT NULL THEN decode(value)
            ELSE decode(unhex(array_to_string(list_transform(
                regexp_extract_all(hex(value),
                    '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]'
                    || '|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]'
                    || '|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]'
                    || '|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]'
                    || '|E0[AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F]|ED[89][0-9A-F]'
                    || '|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?'
                    || '|..'),
                lambda t: CASE WHEN regexp_full_match(t,
                    '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]'
                    || '|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]'
                    || '|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]'
                    || '|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), '')))
        END AS log_data
FROM _distinct_records
