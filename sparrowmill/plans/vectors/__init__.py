"""Pre-trained word vectors: loading, nearest-neighbour search and 2D projection."""
