"""Discovery, auditing and Parquet conversion of files published by open-data portals."""
