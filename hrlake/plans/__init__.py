"""The jobs: each a function of (spark, tables_folder) returning a DataFrame."""
