"""Streaming jobs that update tables as Parquet files arrive in a directory.

The jobs don't use watermarks, because quotes are accepted no matter how late they arrive. Each
job can be stopped at any point and restarted from the same checkpoint directory.
"""
