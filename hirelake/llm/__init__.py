"""Operators that turn web pages and documents into training data for language models.

Nothing else in the library imports this package, so it can be left out of a deployment.
"""

from hirelake.session import register_pickle_by_value

register_pickle_by_value(__name__)
