"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Columns added
by an operator replace any input columns with the same name.
"""
