-- One ledger row per id: converted first, else with an error, then smallest destination and error.
SELECT DISTINCT ON (id) id, path, modificationTime, dest_path, length, error
FROM conversion_ledger
ORDER BY id, dest_path IS NULL, dest_path, error IS NULL, error
