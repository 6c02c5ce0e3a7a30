"""Batch jobs. Each takes its inputs and outputs as arguments: DataFrames, keyed tables, sources, sinks or folders."""
