-- Books holding each exact sheet name, and books where it is the first sheet.
WITH b AS (SELECT DISTINCT book_id, sheet_names FROM decoded_books WHERE sheet_names IS NOT NULL),
s AS (SELECT book_id, unnest(sheet_names) AS sheet, generate_subscripts(sheet_names, 1) AS pos FROM b)
SELECT sheet, count(DISTINCT book_id)::BIGINT AS books,
       count(DISTINCT book_id) FILTER (WHERE pos = 1)::BIGINT AS first_in
FROM s GROUP BY sheet
