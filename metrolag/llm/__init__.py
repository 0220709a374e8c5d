"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator

- preserves all input rows and columns, and returns an empty DataFrame for empty input;
- adds its results as columns, overwriting any input columns with the same names;
- processes every text without truncation, and treats null text as empty;
- produces the same result for rows with the same id and text;
- sorts null ids last, and breaks ties between texts with the same id by text hash.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""
