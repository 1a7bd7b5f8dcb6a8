"""Generic DataFrame and table operators, parameterised by keys, columns and patterns."""
