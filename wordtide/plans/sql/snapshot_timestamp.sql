-- Every line of every read with the read's timestamp.
SELECT snapshot_id, taken_at AS ts, CAST(unnest(generate_series(0, len(texts) - 1)) AS INTEGER) AS line_no, unnest(texts) AS text FROM snapshots
