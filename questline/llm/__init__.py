"""Preparation of text corpora for language-model training.

Filters, near-duplicate detection, decontamination, mixing, sharding, search and
classifiers over tables of documents, embeddings and web pages.
"""
