-- uses: catalogue
SELECT DISTINCT tag FROM occurrences WHERE tag <> 'Unknown'
