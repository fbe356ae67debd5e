"""Operators that prepare a text corpus for training a language model.

Operators take DataFrames with `doc_id` and `text` columns. Unless documented otherwise, null text
is treated as empty, a null id is a valid id, duplicate input rows each produce their own result,
extra columns are ignored regardless of name, and empty input produces empty output.
"""
