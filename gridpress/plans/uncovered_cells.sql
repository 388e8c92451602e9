-- Filled 'Database' cells outside both rectangles of layout 'standard'.
WITH books AS (
    SELECT DISTINCT book_id FROM decoded_books
), cells AS (
    SELECT DISTINCT c.book_id, c."row", c.col, c.text
    FROM sheet_cells c JOIN books b USING (book_id) WHERE c.sheet = 'Database'
)
SELECT c.book_id, c."row", c.col, c.text FROM cells c
WHERE c.text IS NOT NULL AND c.text <> ''
  AND NOT EXISTS (
    SELECT 1 FROM layouts s WHERE s.layout = 'standard'
      AND c."row" BETWEEN s.min_row AND s.max_row AND c.col BETWEEN s.min_col AND s.max_col)
