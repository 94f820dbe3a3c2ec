"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a `text` column and, where required, a `doc_id` column. Unless
documented otherwise, they return the same rows with additional columns. An input column with the
same name as an output column is overwritten; all others pass through.
"""
