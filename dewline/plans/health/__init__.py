"""Jobs that find faulty devices."""
