"""Writers: quoted CSV, tab-separated bulk loads, partitioned Parquet and JDBC."""
