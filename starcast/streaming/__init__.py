"""Streaming jobs that incrementally update a store's tables as files arrive.

Each ``start_*`` function takes streaming DataFrames and returns the running query. Each ``stream_*`` job runs
one of these queries over the input files currently available and returns the stored result. Rerunning a job
with the same ``output_dir`` processes only the files added since the previous run.
"""
