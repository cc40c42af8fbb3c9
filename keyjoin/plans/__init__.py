"""Ready-made jobs over the trip, complaint, sales and message tables.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` is the folder
holding the Parquet tables, and returns a DataFrame; nothing is collected.
"""
