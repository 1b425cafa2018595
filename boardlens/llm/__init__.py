"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator on DataFrames; ``queries`` applies every
operator to the whole tables of a folder.  Nothing outside this subpackage
imports it.
"""
