"""Text and vector operators for preparing large training corpora.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies the operators to the tables of a data folder.  Nothing else in the
package imports this subpackage.
"""
