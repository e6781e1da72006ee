"""Jobs that write and read the time-series store, with their reference SQL queries."""
