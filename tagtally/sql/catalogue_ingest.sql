-- uses: catalogue
SELECT * FROM catalogue
