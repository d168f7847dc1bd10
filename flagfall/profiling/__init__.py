"""Source data profiling: volume, columns, distributions and schema drift."""
