"""Jobs over a folder of loan and score tables: each takes ``(spark, data_dir)``.

A job reads the tables it needs from ``data_dir`` and returns a DataFrame
(lazily planned; nothing is collected unless a step must write).
"""
