"""ledgerlens: payment-fraud analytics on Spark.

Loads and profiles payment records, cleans and enriches them, builds
customer profiles and a reporting mart, checks data quality, trains and
explains class-weighted fraud classifiers and publishes risk scores, all as
DataFrame and ``pyspark.ml`` jobs.
"""
