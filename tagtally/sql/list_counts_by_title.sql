-- uses: list_state
SELECT * FROM title_counts
