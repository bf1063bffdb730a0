"""Preparation of text corpora for language-model training.

Each module holds one operator over tables of documents, pages or
conversations: archives without repeated payloads, source mixing, removal of
repeated passages, pseudonyms for personal data, URL filtering, secret
scanning, near-duplicate groups, chat formatting, benchmark decontamination
and quality rules. ``jobs`` applies each to the tables of one folder.
"""
