"""cardwise: credit-card and loan analytics on Apache Spark.

The package turns raw customer, branch, transaction, edit and loan-feed
records into a conformed card warehouse and answers lookups, billing runs,
rankings, data-quality reports, loan analytics and streaming updates over it.
Every operator is a function from DataFrames to a DataFrame, so the work is
planned by Catalyst and runs on the executors.
"""

__version__ = "0.1.0"
