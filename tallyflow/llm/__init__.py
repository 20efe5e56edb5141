"""Prepare a text corpus for language model training: filtering, deduplication, mixing and sharding.

Every operator takes a DataFrame of documents and the names of its id and text columns. All operators
follow these conventions, and each documents any additional edge-case behaviour:

- Null text is treated as empty, and text is never truncated.
- Null ids are allowed and sort last. Rows with the same id but different text are distinct documents.
- Other columns pass through regardless of name, unless a result column of the same name replaces them.
- Empty input produces an empty result with the usual schema.
"""
