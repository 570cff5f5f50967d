"""Jobs: the operators wired to a folder of tables and to path arguments.

Each job module has two kinds of entry points: ``run_*`` functions that take explicit
paths (what a scheduled program passes on its command line), and functions of
``(spark, folder)`` that read the standard table names under one folder.
"""
