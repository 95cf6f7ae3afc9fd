"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and pack.

Operators take and return DataFrames. Documents have ``doc_id`` (bigint) and ``text`` columns.
Unless an operator states otherwise, words are delimited by space, tab, line feed, vertical tab,
form feed or carriage return, and null text is treated as empty. All other input columns are passed
through, except that an output column overwrites an input column of the same name.
"""
