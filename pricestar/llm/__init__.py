"""Operators that prepare text corpora for training language models.

Each module holds one operator: quality rules, line and near-duplicate removal,
benchmark decontamination, secret scans, quality scores, token counts, chat
rendering, packing and token files.  :mod:`pricestar.llm.jobs` applies them to
stored tables.
"""
