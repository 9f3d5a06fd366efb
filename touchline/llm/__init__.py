"""Operators that prepare web text, pages and vectors as training data.

Nothing else in the library imports this package.  ``queries`` holds one
function per operator that applies it to a folder of tables.
"""
