-- An existing ledger, unchanged by setup, repeated rows kept.
SELECT id, path, modificationTime, dest_path, length, error FROM conversion_ledger
