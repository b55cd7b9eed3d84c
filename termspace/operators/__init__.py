"""DataFrame transformations for records, tokens, dictionaries, weights and document vectors."""
