"""Operators that prepare text corpora for training: language, duplicates, leaks, tokens, archives.

Every operator takes DataFrames and column names and returns a DataFrame; ``queries``
applies each of them to whole exported tables. Nothing else in the library imports this
package.
"""
