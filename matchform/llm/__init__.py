"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented
otherwise:

- Null text is treated as empty, and long text is not truncated.
- Each input row produces one output row, including duplicates and rows with a null `doc_id`.
- Empty input produces an empty result with the usual schema.
- Other columns are passed through or ignored, regardless of name. An output column overwrites
  any input column with the same name.

Intermediate tables go to shared scratch storage, so executor loss only reruns in-flight tasks.
"""
