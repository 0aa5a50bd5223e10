-- The rows of the HTML export.
SELECT * FROM html_lines
