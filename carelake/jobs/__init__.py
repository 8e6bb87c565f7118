"""Entry points: one function of (spark, data_root) per named query.

`data_root` is a folder holding the input tables as `<name>.parquet`.  Each
function reads what it needs, runs the library plan and returns a
DataFrame; jobs that publish tables write them under the session's shared
folder (`spark.checkpoint.dir`).
"""
