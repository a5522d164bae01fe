-- uses: catalogue, history
SELECT item_id, valid_from, valid_to, name, source, tags, episodes, n_crawls FROM history
