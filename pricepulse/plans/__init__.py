"""Plans: operators wired to the stored tables, one function per query.

Each public function takes ``(spark, data_dir)`` -- the folder holding the
Parquet tables -- plus keyword parameters, and returns a lazy DataFrame.
"""
