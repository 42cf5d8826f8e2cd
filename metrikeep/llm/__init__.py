"""Corpus preprocessing for language model training. The rest of the library does not use it."""
