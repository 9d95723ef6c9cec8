"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, root)``: ``root`` is the folder holding the input
tables as ``<name>.parquet``. Jobs that own a table write it into a fresh run
folder under the shared work root (see :mod:`clickgem.session`) and return it
read back; the others return a lazy DataFrame.
"""
