"""Reading and writing: landed CSV files, Parquet inputs, scratch space and published outputs."""
