"""Structured Streaming jobs over the feeds. Each returns its stored result once the stream has caught up.

Each job stores its checkpoint in ``output_dir``, so rerunning it with the same directory resumes
where it left off.

The feeds can deliver arbitrarily late data. A watermark would drop late rows, and without one
Spark's stateful operators keep unbounded state on the executors and route all rows of a hot key
to a single executor. The jobs therefore store their state in their own Parquet tables and reduce
each micro-batch before the shuffle.
"""
