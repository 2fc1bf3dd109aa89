"""Order analytics on Spark: clean raw order feeds, profile them, report on
revenue and profit, train and compare sales regressors, and score requests.

Every job is a function from DataFrames to a DataFrame, so it runs the same on
a laptop session and on a cluster. See README.md for the list of jobs.
"""

__version__ = "0.1.0"
