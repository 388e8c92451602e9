-- Sheet names of every decoded book with their 1-based position.
WITH b AS (SELECT DISTINCT book_id, sheet_names FROM decoded_books WHERE sheet_names IS NOT NULL)
SELECT book_id, (generate_subscripts(sheet_names, 1))::INTEGER AS position, unnest(sheet_names) AS sheet FROM b
