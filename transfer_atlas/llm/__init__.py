"""Operators that prepare text for training language models.

They take a DataFrame with a ``text`` column and, where documents are compared or labelled, an
integer ``doc_id``. Unless documented otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD;
- documents are processed in full, without truncation;
- empty input produces an empty result with the usual schema;
- extra columns do not affect processing. Operators that add columns overwrite existing columns of
  the same name, and operators that only filter rows return the remaining rows unchanged.
"""
