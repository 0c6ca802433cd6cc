"""Reading raw feeds and workbooks; writing delimited text and published partitions."""
