"""Jobs: each reads the input tables from a folder and returns one report.

Every job is a function of ``(spark, tables_dir)``; jobs that publish a table
write it into a fresh folder under the session's shared checkpoint folder.
"""
