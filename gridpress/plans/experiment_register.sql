-- The information block of each path's newest workbook that holds the sheet, typed field by field.
WITH n AS (SELECT path, arg_max(book_id, (modificationTime, book_id)) AS book_id FROM decoded_books
           WHERE list_contains(sheet_names, 'Database') GROUP BY path),
c AS (SELECT DISTINCT book_id, "row", col, kind, text, num, ts FROM sheet_cells
      WHERE sheet = 'Database' AND "row" BETWEEN 1 AND 18 AND col IN (1, 2)),
f AS (SELECT k.book_id, k.text AS name, v.kind, v.text, v.num, v.ts,
             row_number() OVER (PARTITION BY k.book_id, k.text ORDER BY k."row") AS nth
      FROM c k LEFT JOIN c v ON v.book_id = k.book_id AND v."row" = k."row" AND v.col = 2 WHERE k.col = 1),
t AS (SELECT * FROM f WHERE nth = 1)
SELECT n.path, n.book_id,
       any_value(t.text) FILTER (name = 'Experiment ID') AS experiment_id,
       any_value(t.text) FILTER (name = 'Title') AS title,
       any_value(t.text) FILTER (name = 'Project code') AS project_code,
       any_value(t.text) FILTER (name = 'Instrument') AS instrument,
       any_value(t.text) FILTER (name = 'Status') AS status,
       any_value(t.ts::DATE) FILTER (name = 'Start date' AND kind = 'datetime') AS start_date,
       any_value(t.ts::DATE) FILTER (name = 'End date' AND kind = 'datetime') AS end_date,
       any_value(t.num) FILTER (name = 'Temperature (°C)' AND kind IN ('int', 'float')) AS temperature,
       any_value(t.num) FILTER (name = 'Batch size (kg)' AND kind IN ('int', 'float')) AS batch_size,
       any_value(t.num = 1) FILTER (name = 'Approved' AND kind = 'bool') AS approved
FROM n LEFT JOIN t ON t.book_id = n.book_id GROUP BY n.path, n.book_id
