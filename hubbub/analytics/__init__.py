"""Reports over stored messages, polls and archives. They take DataFrames and return DataFrames."""
