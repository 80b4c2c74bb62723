"""Reading and writing: input tables, text files, uploads, scratch space and stored state."""
