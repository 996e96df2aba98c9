"""Corpus preparation for language-model training, over tables of documents and web pages."""
