"""Structured Streaming jobs over the activity log and over newly landed files.

Results must stay exact however late rows arrive, so no job drops data by
watermark.  Stateful steps keep their state in the query's checkpoint, and
every sink writes each micro-batch into its own ``_batch`` partition with
dynamic partition overwrite: a batch that is re-run after a failure replaces
its own output, so each input is delivered exactly once across restarts.
"""
