"""Train word embeddings on plain-text books and character-level language models on HTML books."""
