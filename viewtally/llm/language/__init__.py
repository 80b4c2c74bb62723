"""Language identification using a byte-level bidirectional GRU."""
