"""Operators that prepare text corpora for training language models.

Each module implements one DataFrame operator, and `queries` applies them to a directory of corpus
tables. No other part of the library imports this package.
"""

from perigee.session import register_pickle_by_value

register_pickle_by_value(__name__)
