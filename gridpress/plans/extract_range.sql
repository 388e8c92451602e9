-- Positions of C8:F50 on each book's 'Database' sheet, rows clipped at the sheet's last row.
WITH books AS (
    SELECT DISTINCT book_id FROM decoded_books
), cells AS (
    SELECT DISTINCT book_id, "row", col, text FROM sheet_cells WHERE sheet = 'Database'
), last AS (
    SELECT book_id, max("row") AS last_row FROM cells GROUP BY book_id
), rows_ AS (
    SELECT b.book_id, unnest(range(8, least(50, l.last_row) + 1)) AS "row"
    FROM books b JOIN last l USING (book_id)
), pos AS (
    SELECT book_id, "row", unnest(range(3, 7)) AS col FROM rows_
)
SELECT p.book_id, p."row"::INTEGER AS "row", p.col::INTEGER AS col, c.text
FROM pos p LEFT JOIN cells c ON c.book_id = p.book_id AND c."row" = p."row" AND c.col = p.col
