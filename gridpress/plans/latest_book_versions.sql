-- Per path: distinct versions and the newest decoded version with its error.
WITH b AS (SELECT DISTINCT book_id, path, modificationTime, error FROM decoded_books),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC, book_id) AS rn,
             count(DISTINCT book_id) OVER (PARTITION BY path) AS versions FROM b)
SELECT path, versions::BIGINT AS versions, modificationTime AS latest_time, book_id AS latest_book_id, error AS latest_error
FROM r WHERE rn = 1
