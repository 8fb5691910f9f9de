"""Structured Streaming jobs over the listing feed and the review log.

Each job reads its feed with the file stream source, keeps its progress and
de-duplication state in a checkpoint folder, and writes its result to a
stored Parquet table. Stopping and restarting a job resumes from the last
committed micro-batch: no row is counted twice and none is lost.
"""
