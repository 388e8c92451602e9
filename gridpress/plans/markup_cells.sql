-- Distinct cells whose text holds markup characters, with the escaped text.
SELECT DISTINCT book_id, sheet, "row", col, text,
       replace(replace(replace(text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS escaped
FROM sheet_cells WHERE contains(text, '<') OR contains(text, '>') OR contains(text, '&')
