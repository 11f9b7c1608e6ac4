"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Offsets are zero-based and measured in code points. End offsets are exclusive.
- Output columns overwrite input columns of the same name. Other columns are never interpreted.
- Intermediate results are written to shared cluster storage, so executor loss only costs a retry.
"""
