-- Rows whose path ends in a workbook suffix, case-sensitive; repeats kept.
SELECT path, modificationTime, length FROM landing_files
WHERE suffix(path, '.xlsx') OR suffix(path, '.xlsm') OR suffix(path, '.xls')
