"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with a ``text`` column and, where documents are compared
or labelled, an integer ``doc_id``. Unless documented otherwise, every operator

- treats null text as an empty string and never truncates text;
- returns one row per input row, so duplicates are preserved and empty input gives empty output;
- overwrites any input column that shares a name with an output column, and ignores unrelated columns.
"""
