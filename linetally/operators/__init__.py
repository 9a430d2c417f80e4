"""DataFrame -> DataFrame transforms; each works on batch DataFrames and, where
noted, on streaming ones."""
