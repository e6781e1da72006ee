"""Jobs that publish, decode and audit topic messages, with their reference SQL queries."""
