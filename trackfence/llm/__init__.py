"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with a bigint ``doc_id`` and a string ``text``.
Unless its docstring says otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Texts are never truncated.
- A null ``doc_id`` is preserved, and sorts last wherever rows are ordered by id.
- Duplicate rows are all returned, each with the same result.
- Empty input produces an empty result with the usual schema.
- Other columns do not affect the result, regardless of their names. An operator that passes them through
  overwrites any whose name matches one of its output columns.
"""
