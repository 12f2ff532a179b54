"""The jobs and analyses of the study.

There are three kinds of function. Transformations take DataFrames and write nothing. Jobs take a `Lake` and
write tables, reports and models. Entry points take `(spark, data_dir)`, compute one result from the raw tables
in an input directory, and write any outputs to the cluster's shared directory.
"""
