"""Readers and writers: input tables, the corpus, the document store and the manifest."""
