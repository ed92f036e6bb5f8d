"""Composed jobs.  Each public function takes ``(spark, tables_dir)`` (plus
optional settings) and returns the job's result DataFrame."""
