"""Serial-numbered warehouse stock analytics on Spark DataFrames."""
