"""Column expressions shared by the operators: text, dates and numbers, postcodes,
provider replies and distances. All are native Spark expressions except Unicode
composition (an Arrow-batched pandas UDF)."""
