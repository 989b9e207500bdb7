"""logweave: security event logs to a temporal property graph, on Spark DataFrames.

Entry points are in `logweave.jobs`; building blocks in `sources`, `functions`,
`operators`, `plans` and `streaming`.
"""
