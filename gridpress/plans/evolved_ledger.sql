-- The existing ledger with a new 'sheet' column, null for every old row.
SELECT id, path, modificationTime, dest_path, length, error, CAST(NULL AS VARCHAR) AS sheet FROM conversion_ledger
