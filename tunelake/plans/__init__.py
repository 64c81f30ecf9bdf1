"""The jobs: each public function either takes DataFrames and returns one, or takes
``(spark, tables_dir)`` and reads the tables it needs from that folder."""
