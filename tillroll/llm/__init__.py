"""Operators that prepare text corpora for training language models.

Deduplication, filtering, scoring, tokenizing, packing, sharding and archive reading over
tables of documents. Every operator takes and returns DataFrames; ``queries`` applies each
one to a folder of tables.
"""
