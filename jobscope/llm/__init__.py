"""Operators for preparing language-model training data from documents, pages and embeddings.

One module per operator; `queries` applies them to a folder of tables.
"""
