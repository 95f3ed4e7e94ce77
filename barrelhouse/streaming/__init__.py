"""Structured Streaming jobs over invoice lines landing as delivery files.

Every job keeps its progress in a checkpoint folder: file sources remember which files
they have read, stateful operators keep their state there, and file sinks commit each
micro-batch exactly once. Stopping a job at any point and starting it again with the
same checkpoint neither repeats nor skips a file or a row.
"""
