"""Incremental versions of the jobs, as Structured Streaming queries.

Every query keeps a checkpoint, so a stopped run resumes where it stopped. Most of them fold
micro-batches into mergeable partial results with ``foreachBatch``: each batch writes its
part under its own batch id, and a replayed batch overwrites exactly its own part, which makes
the sink exactly-once. The current result is the merge of all parts, and ``compact`` folds the
parts into one to keep reads cheap. The watermark query uses Spark's own event-time state.
"""
