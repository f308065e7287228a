"""Price-direction analytics across many time series, built on PySpark.

``sources`` reads and writes data, ``functions`` defines column expressions, ``operators`` transforms
DataFrames, ``models`` trains and applies classifiers, ``jobs`` and ``streaming`` combine these into pipelines
that write results, and ``plans`` exposes each result as a single function over a directory of input tables.
"""

__version__ = "0.1.0"
