"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames: near-duplicate detection, secret
scans, exact vector search, main-text extraction, derived web archive records,
language-model scoring, sequence packing, quotation linking, source mixing and
learned quality rules.  :mod:`ordermart.llm.jobs` applies them to whole tables.
"""
