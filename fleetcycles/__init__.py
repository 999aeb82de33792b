"""Fleet cycle analytics on Spark.

Raw deployment, pickup and ride feeds go in; typed and validated feeds,
quarantined rejects, per-vehicle deployment-to-pickup cycles, ride and cycle
metrics, recent-activity lookups, warehouse marts and streaming variants come
out.  Every operation is a function from DataFrames to DataFrames, so Catalyst
plans each job as a whole.
"""
