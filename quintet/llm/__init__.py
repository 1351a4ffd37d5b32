"""Preparation of text corpora for language-model training: cleaning, selection,
near-duplicate removal, tokenization, scoring, packing and sharding.

Every operator takes and returns DataFrames and names the columns it reads as
arguments, so tables with other or further columns work unchanged.
"""
