-- Cells that differ between a decoded version of a path and the one directly before it.
WITH versions AS (
    SELECT DISTINCT path, modificationTime, book_id FROM decoded_books WHERE sheet_names IS NOT NULL
), pairs AS (
    SELECT path, lag(book_id) OVER (PARTITION BY path ORDER BY modificationTime, book_id) AS old_book_id,
           book_id AS new_book_id
    FROM versions
), cells AS (
    SELECT DISTINCT book_id, sheet, "row", col, text FROM sheet_cells
), old AS (
    SELECT p.*, c.sheet, c."row", c.col, c.text FROM pairs p JOIN cells c ON c.book_id = p.old_book_id
), new AS (
    SELECT p.*, c.sheet, c."row", c.col, c.text FROM pairs p JOIN cells c ON c.book_id = p.new_book_id
    WHERE p.old_book_id IS NOT NULL
)
SELECT coalesce(n.path, o.path) AS path, coalesce(n.old_book_id, o.old_book_id) AS old_book_id,
       coalesce(n.new_book_id, o.new_book_id) AS new_book_id, coalesce(n.sheet, o.sheet) AS sheet,
       coalesce(n."row", o."row") AS "row", coalesce(n.col, o.col) AS col,
       CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.text AS old_text, n.text AS new_text
FROM old o FULL JOIN new n
  ON o.new_book_id = n.new_book_id AND o.sheet = n.sheet AND o."row" = n."row" AND o.col = n.col
WHERE o.path IS NULL OR n.path IS NULL OR o.text IS DISTINCT FROM n.text
