"""Predefined queries over a directory of the lender's tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The directory contains one
``<table>.parquet`` per table and is treated as read-only: queries write to a new location in the
session's shared directory. For persistent outputs, call the jobs in ``loanrisk.plans`` and
``loanrisk.streaming`` with your own output locations.
"""
