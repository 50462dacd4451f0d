"""pricestar: an incremental food-price star-schema warehouse on Spark DataFrames.

Raw price feeds are cleaned into a staging table, four dimensions get stable
surrogate keys, only facts of new grains are appended, data-quality problems
are reported as tables, and a flat view serves filtering and aggregation.
"""

__version__ = "0.1.0"
