"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a `text` column, plus an integer `doc_id` if they compare or sort
documents. Per-document operators add result columns without a shuffle, overwriting any input column
of the same name. The other operators read only their documented input columns and return a new
DataFrame.

Nothing else in the library depends on this subpackage.
"""
