"""Search index maintenance jobs, with equivalent reference SQL."""
