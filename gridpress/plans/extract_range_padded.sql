-- All 172 positions of C8:F50 for every book that has a 'Database' sheet.
WITH books AS (
    SELECT DISTINCT book_id FROM decoded_books WHERE list_contains(sheet_names, 'Database')
), cells AS (
    SELECT DISTINCT book_id, "row", col, text FROM sheet_cells WHERE sheet = 'Database'
), pos AS (
    SELECT book_id, r."row", c.col
    FROM books, (SELECT unnest(range(8, 51)) AS "row") r, (SELECT unnest(range(3, 7)) AS col) c
)
SELECT p.book_id, p."row"::INTEGER AS "row", p.col::INTEGER AS col, c.text
FROM pos p LEFT JOIN cells c ON c.book_id = p.book_id AND c."row" = p."row" AND c.col = p.col
