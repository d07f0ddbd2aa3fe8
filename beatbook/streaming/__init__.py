"""Structured Streaming jobs for the export, report and change feeds.

Each job is built by a function that takes input streams and a directory and returns a
:class:`~beatbook.streaming.job.StreamingJob`, which can be started, stopped and restarted.

Reports can be filed months late and must still be counted, so no job sets a watermark. State is
kept on disk, in RocksDB or in tables, rather than on the executor heap.
"""
