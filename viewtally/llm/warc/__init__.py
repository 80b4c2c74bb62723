"""Read and write WARC 1.1 web archives as tables of payload chunks."""
