-- The default 'Data Table' section, A1:E20, cut from each book's 'Database' sheet.
WITH books AS (
    SELECT DISTINCT book_id FROM decoded_books
), cells AS (
    SELECT DISTINCT c.book_id, c."row", c.col, c.text
    FROM sheet_cells c JOIN books b USING (book_id) WHERE c.sheet = 'Database'
), last AS (
    SELECT book_id, max("row") AS last_row FROM cells GROUP BY book_id
), rows_ AS (
    SELECT book_id, unnest(range(1, least(20, last_row) + 1)) AS "row" FROM last
), pos AS (
    SELECT book_id, "row", unnest(range(1, 6)) AS col FROM rows_
)
SELECT p.book_id, p."row"::INTEGER AS "row", p.col::INTEGER AS col, c.text
FROM pos p LEFT JOIN cells c ON c.book_id = p.book_id AND c."row" = p."row" AND c.col = p.col
