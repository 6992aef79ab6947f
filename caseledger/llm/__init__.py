"""Preparing text corpora for language-model training.

Each module is one operator over a table of texts (``doc_id``, ``text``):
filtering, de-duplication, decontamination, scoring, tokenising and packing.
``jobs`` applies them to the tables of a folder.
"""
