SELECT * FROM (${credential_lines}) WHERE key IS NOT NULL
