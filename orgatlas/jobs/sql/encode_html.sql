-- Each directory row as an HTML table row, with its index.
SELECT row_index, line FROM html_lines
