"""Jobs: each loads its tables from a folder and returns (or lands) a result."""
