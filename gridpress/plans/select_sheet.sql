-- Whether each book holds the sheet 'Database' exactly, where, or why not.
WITH b AS (SELECT DISTINCT book_id, sheet_names, error FROM decoded_books)
SELECT book_id,
       coalesce(list_position(sheet_names, 'Database') > 0, false) AS found,
       (CASE WHEN list_position(sheet_names, 'Database') > 0 THEN list_position(sheet_names, 'Database') END)::INTEGER AS position,
       CASE WHEN list_position(sheet_names, 'Database') > 0 THEN NULL
            WHEN sheet_names IS NULL THEN error
            ELSE 'sheet_not_found: Database; available: ' || array_to_string(sheet_names, ', ') END AS error
FROM b
