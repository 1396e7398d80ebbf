"""Structured Streaming jobs that incrementally update the tables in a ``Book``.

Late financial records must never be dropped, so no job sets a watermark. State is kept on disk instead: either in
the book, committed atomically with each micro-batch's output, or in RocksDB. Each micro-batch shuffles only the
stored rows that may match it and rewrites only the files that contain changed rows.
"""
