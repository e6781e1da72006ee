"""Dashboard jobs over the time-series store, with equivalent reference SQL."""
