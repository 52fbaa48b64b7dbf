"""payerlens: health-plan analytics on Spark.

Members, providers, medical claims and pharmacy claims are read as Spark
DataFrames; every report, quality measure, rule audit and search job in this
package is a function from DataFrames to a DataFrame, so Catalyst plans the
whole job and the work runs on the executors.
"""

__version__ = "0.1.0"
