"""Jobs of ``(spark, tables_dir)``: read the input tables, run operators, write
what must be stored and return the result as a DataFrame."""
