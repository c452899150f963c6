"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as an empty string. Texts are never truncated.
- Ids may be null or duplicated. Every input row is processed, and null ids sort last.
- Each operator documents either the columns it returns or the columns it adds. An added column
  overwrites an input column of the same name; all other input columns pass through unchanged.
- Empty input produces an empty DataFrame with the usual output schema.

``queries`` applies each operator to the tables in a folder.
"""
