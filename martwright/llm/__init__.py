"""Text preprocessing for LLM training: filtering, deduplication, decontamination, formatting and packing.

Operators take DataFrames. Documents have an integer `doc_id` and a string `text`, and null text is treated as empty.
Other columns may have any name: an operator either drops them or passes them through, overwriting only its documented
output columns. Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
