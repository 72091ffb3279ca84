"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- other columns pass through, except that an output column overwrites an input column of the same name;
- every input row produces one output row, so duplicate rows get identical results;
- a row with a null `doc_id` is never compared with other documents;
- empty input produces an empty DataFrame with the output schema.
"""
