"""Jobs: each reads the sources of a data folder, runs operators and returns (or stores) a table."""
