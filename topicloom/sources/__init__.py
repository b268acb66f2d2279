"""Readers and writers for corpora, word lists, count matrices, models and reports."""
