"""Operators that prepare a text corpus for language model training. The rest of gridbook does not depend on them.

Unless documented otherwise, an operator returns its input rows and columns with its output columns added.
An input column with the same name as an output column is overwritten; all others pass through without being read.
"""
