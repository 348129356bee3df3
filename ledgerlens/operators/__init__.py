"""DataFrame-to-DataFrame operators. They take column names as arguments where the
register's schema is not fixed, never collect table data to the driver, and avoid
tasks that hold a whole hot group."""
