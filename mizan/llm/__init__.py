"""Operators that prepare text corpora for training language models:
deduplication, filtering, scoring, extraction, decontamination, mixing and
vector search. Nothing else in the library imports this package."""
