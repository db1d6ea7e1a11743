"""Reading and writing: Parquet tables, topic folders and framed Avro values."""
