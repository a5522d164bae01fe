-- uses: catalogue
SELECT * FROM current_catalogue
