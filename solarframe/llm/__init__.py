"""Operators that turn a text corpus into training data, each a DataFrame job.

Documents are rows with a ``bigint`` id and a text. Unless an operator says otherwise, a null text is an
empty one, rows with equal ids are one document, a null id ranks after every other id, and further
columns of the input neither matter nor clash with an operator's own names.
"""
