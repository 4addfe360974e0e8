"""Finance warehouse jobs built on the library.

Each job takes a SparkSession and the source data directory, and returns a DataFrame. Jobs that publish tables
also accept a target `database`, and create a new one in shared storage if it is omitted.
If a job's result can be expressed in plain SQL, the query is stored next to its code and named after the job.
"""
