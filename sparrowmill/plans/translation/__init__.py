"""Translation pipeline for a parallel corpus: sentence pairs, vocabularies, padded sequences and model training."""
