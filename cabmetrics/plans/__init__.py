"""Jobs with side effects and the runnable ``(spark, source_dir)`` jobs."""
