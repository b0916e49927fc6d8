"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenization and sharding.

The operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns. Extra columns
are passed through, but are overwritten if they share a name with an operator's output column.
:mod:`pitwall.llm.jobs` applies each operator to a directory of tables.
"""
