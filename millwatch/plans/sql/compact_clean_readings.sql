-- The compacted clean table holds exactly the clean readings.
SELECT * FROM clean
