"""Training-data operators: sharding, language, secrets, duplicates, URLs, tokens, quality and mixing."""
