"""Preparation of text corpora for language-model training.

Each module holds one operation over a table of documents, pages or vectors:
language identification, removal of repeated passages, near-duplicate search
over vectors and over fingerprints, main-text extraction from web pages, token
counts, byte-pair encoding, removal of benchmark passages, URL rules, and
replacement of personal data.  ``queries`` applies them to the tables of a
folder.
"""
