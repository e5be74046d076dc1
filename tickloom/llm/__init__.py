"""Text corpus preprocessing for language model training.

Unless documented otherwise, each operator returns one row per input row, with its output columns
added. Input columns pass through unchanged regardless of name, except that an output column
overwrites an input column of the same name. Null text is treated as an empty string, text is never
truncated on read, and empty input produces empty output. Spans are zero-based, end-exclusive code
point offsets.
"""
