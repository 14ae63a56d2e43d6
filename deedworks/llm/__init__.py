"""Prepare a text corpus for language model training: audit, filter, deduplicate, sanitise, tokenize, pack.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns and reads
only those, so additional columns may have any name or content. Null text is treated as empty, text is
never truncated, and empty input produces empty output. Each operator documents how it handles null IDs,
ties and duplicate rows. Inputs are evaluated more than once, so they must be deterministic, as stored
tables are.
"""
