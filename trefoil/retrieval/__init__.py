"""Question answering over the ratings: profiles, chunks, embeddings, search, prompts and answers."""
