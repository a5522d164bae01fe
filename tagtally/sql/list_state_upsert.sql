-- uses: list_state
SELECT * FROM list_state
