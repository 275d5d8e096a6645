"""Operators that prepare a text corpus for training a language model.

They read documents from the columns ``doc_id`` and ``text``. An operator that returns its input
rows preserves all their columns; added columns overwrite input columns of the same name. Empty
input produces an empty result with the usual schema. Text is never truncated, so the longest
document must fit in a task's memory.
"""
