"""Where data comes from: the register's Parquet tables, the paged listing service
(a Spark data source, the fetch log, landed pages and page files) and geocoding
cache files."""
