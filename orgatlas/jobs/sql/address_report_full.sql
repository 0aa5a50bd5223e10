-- The addresses in every candidate's latest response.
SELECT * FROM refreshed_directory
