"""Structured Streaming forms of the jobs.

Every job reads its topic folder as a stream with a declared schema, keeps
its state in the checkpoint, and writes to a sink that tolerates replays
(the file sink's commit log, or per-batch folders overwritten by batch id).
Run it again with the same checkpoint and it resumes with the files that
landed since.  Each ``*_run`` function processes what is available and
returns; the ``(spark, base_dir)`` jobs run once into a fresh folder and
read the sink back as the job's final result.

Keyed-state jobs apply records in arrival order: within a micro-batch they
sort by ``rec_id``, and across micro-batches they rely on files landing in
arrival order (a file stream takes files by modification time).
"""
