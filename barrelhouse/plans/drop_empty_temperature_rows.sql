-- Temperature records with at least one non-null field.
SELECT * FROM temperature_readings WHERE NOT (region IS NULL AND country IS NULL AND state IS NULL AND city IS NULL AND month IS NULL AND day IS NULL AND year IS NULL AND temperature IS NULL)
