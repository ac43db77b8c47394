"""Machine learning models that train on Spark and return their predictions as DataFrames."""
