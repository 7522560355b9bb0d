"""Text corpus preprocessing for language model training. Not imported by the rest of the library.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null text is
treated as empty, text is never truncated, each row is processed independently (including duplicates
and rows with a null id), empty input produces empty output, and output columns overwrite input
columns of the same name.
"""
