"""Writers for open formats, time-ordered and versioned tables, and Spark catalog tables and views."""
