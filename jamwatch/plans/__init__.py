"""Named jobs: each takes ``(spark, base)`` -- the folder holding the landed
tables -- reads what it needs and returns the result DataFrame."""
