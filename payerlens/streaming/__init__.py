"""Structured Streaming jobs: continuous feed loading, question answering and rolling care gaps.

Each job reads files as they land in a folder, processes every micro-batch
with ``foreachBatch`` and writes its outputs keyed by batch id or source
file, so a batch replayed after a restart replaces its own output instead of
adding to it.  Progress lives in the checkpoint folder the caller passes,
which should sit under the cluster's shared ``spark.checkpoint.dir``.
"""
