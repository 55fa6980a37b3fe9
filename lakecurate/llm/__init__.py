"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents or chat table.  They share a
few rules: a null text counts as an empty one, operators read only the columns
they name (so other columns may carry any name), and whatever is cut to shorten
a plan is written to the shared folder of :mod:`lakecurate.session`.
"""
