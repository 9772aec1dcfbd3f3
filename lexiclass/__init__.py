"""lexiclass: text classification jobs on Spark DataFrames and Spark ML.

Raw crawled lines become labelled articles, unspaced text is segmented against a
dictionary table, token arrays are filtered and turned into count vectors over a
reproducible vocabulary, and logistic-regression, decision-tree and linear SVM
classifiers are trained, stored, applied and evaluated.
"""

__version__ = "0.1.0"
