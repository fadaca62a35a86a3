"""Operators that prepare text corpora for language-model training.

Deduplication, language and quality filters, license and main-text
extraction, tokenising, packing and vector search, each as a Spark job over
whole tables. Nothing else in the library imports this package.
"""
