"""Text corpus preparation for language-model training: cleaning, deduplication, scoring, encoding and packing.

Unless documented otherwise, an operator preserves all input rows and columns and appends its output columns. An
output column replaces any input column of the same name; no other names are reserved. Empty input produces
empty output. Null text is treated as empty. ``hemifit.llm.jobs`` applies each operator to a directory of tables.
"""
