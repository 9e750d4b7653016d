"""Jobs: the warehouse loads and the report queries over a data folder."""
