"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator
documents otherwise, these conventions apply:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Operators that evaluate each text independently return one row per input row, regardless of id.
- Operators that compare documents need unique ids. They drop rows with a null id and deduplicate
  by id, keeping the row whose text sorts last.
- Operators that add columns pass other columns through and overwrite any with the same name.
- Empty input produces an empty result with the usual schema.
"""
