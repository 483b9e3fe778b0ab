"""Column expressions shared by the jobs; all are built-in Spark functions
except the accent folding helper, which needs Unicode decomposition."""
