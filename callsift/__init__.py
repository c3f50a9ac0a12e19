"""callsift: tabular classification of bank telemarketing calls on Spark.

The package turns raw call records into a clean, validated table, one-hot
encodes the categorical call features, makes an exact and repeatable holdout
split, fits a Gini classification tree with Spark MLlib, scores new requests in
batch or as a stream, and evaluates predictions (its own and stored ones) as
small report DataFrames.  All row-level work is expressed with the DataFrame
API so that Catalyst plans it and the executors run it.
"""

__version__ = "0.1.0"
